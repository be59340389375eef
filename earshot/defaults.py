"""Default options shared by the jobs."""

SEED = 42

# Number of rows sampled from the merged table, and number of entries in a top-songs list.
SAMPLE_ROWS = 10_000
TOP_SONGS_LIMIT = 5

# Negative samples (unplayed items) per test user, and per positive pair in a training epoch.
TEST_NEGATIVES = 99
TRAIN_NEGATIVES = 4

# Length of a recommendation list, which is also the cutoff of the ranking metrics.
TOP_K = 10

# Scores equal to this many decimals are tied, so floating-point summation order never affects a rank.
SCORE_DECIMALS = 9

# Inclusive range of distinct item counts for a moderately active user.
MODERATE_ACTIVITY = (10, 50)

# Users per preview, songs per previewed user, and songs shown from a selected user's history.
PREVIEW_USERS = 10
PREVIEW_SONGS = 3
HISTORY_LIMIT = 15

# Sizes of the network's input (user and item embeddings, half each) and of its hidden layers.
LAYERS = (64, 32, 16, 8)

# Model names as they appear in results, and the models selected by each option.
MLP = "MLP"
ITEMCF = "ItemCF"
MODEL_CHOICES = {"mlp": (MLP,), "itemcf": (ITEMCF,), "both": (MLP, ITEMCF)}

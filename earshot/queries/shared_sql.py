"""Common table expressions (CTEs) shared by the SQL queries."""

MERGED = """merged AS (
    SELECT DISTINCT p.user_id, p.song_id, p.listen_count, s.title, s.artist_name, s.album, s.release_year
    FROM plays p LEFT JOIN songs s ON p.song_id IS NOT DISTINCT FROM s.song_id)"""

FIRST_SONG_ROWS = """first_rows AS (
    SELECT * FROM songs QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY line_no) = 1)"""

MAPPINGS = """mappings AS (
    SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY original) - 1 AS idx, original
    FROM (SELECT 'user' AS kind, user_id AS original FROM plays UNION SELECT 'song', song_id FROM plays)
    WHERE original IS NOT NULL)"""

DISTINCT_REPORTS = "reports AS (SELECT DISTINCT * FROM play_feed)"

PARSED_LINES = """split AS (
    SELECT file_name, line_no, string_split(trim(line, ' ' || chr(9) || chr(13)), chr(9)) AS fields
    FROM file_lines WHERE file_name IN ('train.rating', 'test.rating', 'test.negative')),
numbers AS (
    SELECT file_name, line_no,
        [CASE WHEN regexp_full_match(f, '[0-9]{1,18}') THEN try_cast(f AS BIGINT) END FOR f IN fields] AS ids
    FROM split),
parsed AS (
    SELECT *, CASE WHEN file_name = 'test.negative' THEN list_count(ids) = len(ids)
                   ELSE ids[1] IS NOT NULL AND ids[2] IS NOT NULL END AS good
    FROM numbers)"""

CANDIDATES = """candidates AS (
    SELECT user_id, item_id, min(pos) AS pos, bool_or(is_positive) AS is_positive
    FROM (SELECT user_id, item_id, pos, false AS is_positive FROM test_negatives SEMI JOIN test_ratings USING (user_id)
          UNION ALL SELECT user_id, item_id, 2147483648, true FROM test_ratings)
    GROUP BY ALL)"""

REQUESTED_MODELS = """wanted AS (
    SELECT request_id, user_id, coalesce(top_k, 10) AS top_k, name AS model
    FROM rec_requests, (VALUES ('MLP'), ('ItemCF')) models(name)
    WHERE lower(trim(coalesce(rec_requests.model, ''), ' ')) IN ('', 'both', lower(name))
        AND coalesce(top_k, 10) >= 1 AND user_id IS NOT NULL)"""

RAW_RATINGS = "(SELECT user_id, song_id AS item_id FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL)"
TRAIN_USERS = "SELECT user_id FROM train_ratings"

HIT = "(rank <= 10)::INT"
NDCG = f"{HIT} / log2(rank + 1)"
METRICS = f"count(rank) AS users, avg({HIT}) AS hr, avg({NDCG}) AS ndcg"


def cosines(ratings_table: str = "train_ratings") -> str:
    """Build CTEs for weighted user-item `pairs` and the cosine similarities (`cosines`) of items sharing a user."""
    return f"""pairs AS (SELECT user_id, item_id, count(*) AS weight FROM {ratings_table} GROUP BY ALL),
norms AS (SELECT item_id, sqrt(sum(weight * weight)) AS norm FROM pairs GROUP BY ALL),
cosines AS (
    SELECT item_a, item_b, dot / (na.norm * nb.norm) AS sim
    FROM (SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.weight * b.weight) AS dot
          FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
    JOIN norms na ON na.item_id = item_a JOIN norms nb ON nb.item_id = item_b)"""


def unheard(users_query: str, ratings_table: str = "train_ratings") -> str:
    """Build the `unheard` CTE, pairing each user in `users_query` with every item they have not interacted with."""
    return f"""unheard AS (
    SELECT * FROM (SELECT DISTINCT user_id FROM ({users_query})), (SELECT DISTINCT item_id FROM {ratings_table})
    EXCEPT SELECT user_id, item_id FROM {ratings_table})"""


def itemcf_scores(candidates_table: str) -> str:
    """Build the `itemcf_scores` CTE, scoring candidates by summed cosine similarity. Requires `cosines`."""
    return f"""itemcf_scores AS (
    SELECT r.*, coalesce(s.score, 0) AS score FROM {candidates_table} r LEFT JOIN (
        SELECT user_id, item_b AS item_id, sum(sim) AS score
        FROM pairs JOIN cosines ON item_a = pairs.item_id GROUP BY ALL
    ) s USING (user_id, item_id))"""


def mlp_scores(candidates_table: str) -> str:
    """Build the `mlp_scores` CTE, scoring candidates with the saved network (layer sizes 64, 32, 16, 8)."""

    def build_preactivation(layer: int, unit: int) -> str:
        from_clause = f"FROM dense_layers WHERE layer = {layer} AND unit = {unit}"
        return f"list_dot_product(x, (SELECT weights {from_clause})) + (SELECT bias {from_clause})"

    query = f"""SELECT r.*, u.vec || v.vec AS x, u.vec IS NOT NULL AND v.vec IS NOT NULL AS known
        FROM {candidates_table} r LEFT JOIN user_vectors u USING (user_id) LEFT JOIN song_vectors v USING (item_id)"""
    query = f"SELECT * REPLACE (if(known, x, list_resize([0.0::DOUBLE], 64, 0.0)) AS x) FROM ({query})"
    for layer, num_units in enumerate((32, 16, 8), 1):
        activations = ", ".join(
            f"greatest({build_preactivation(layer, unit)}, 0)"
            for unit in range(num_units)
        )
        query = f"SELECT * REPLACE ([{activations}] AS x) FROM ({query})"
    score_expr = (
        f"CASE WHEN known THEN 1 / (1 + exp(-({build_preactivation(4, 0)}))) ELSE 0 END"
    )
    return f"mlp_scores AS (SELECT * EXCLUDE (x, known), {score_expr} AS score FROM ({query}))"


def both_model_scores(candidates_table: str) -> str:
    """Build the `scores` CTE, with one score per candidate and `model` (MLP and ItemCF)."""
    return f"""{cosines()}, {itemcf_scores(candidates_table)}, {mlp_scores(candidates_table)},
scores AS (SELECT 'MLP' AS model, * FROM mlp_scores UNION ALL SELECT 'ItemCF', * FROM itemcf_scores)"""


def ranked(scores_table: str, tiebreaker: str, partition_by: str = "user_id") -> str:
    """Build the `ranked` CTE, adding a `rank` within each partition by descending score, then `tiebreaker`."""
    return f"""ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY round(score, 9) DESC, {tiebreaker}))::INT AS rank
    FROM {scores_table})"""


TEST_RANKS = f"""{CANDIDATES}, {both_model_scores("candidates")}, {ranked("scores", "pos", "user_id, model")},
test_ranks AS (SELECT user_id, model, rank FROM ranked WHERE is_positive)"""


def both_model_rankings(users_query: str = TRAIN_USERS) -> str:
    """Build the `ranked` CTE, ranking all unseen items per model for each user in `users_query`."""
    return f"""{unheard(users_query)}, {both_model_scores("unheard")}, {ranked("scores", "item_id DESC", "user_id, model")}"""

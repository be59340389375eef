"""Data quality checks. Each check returns its results as a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    repeat,
    size,
    split,
    when,
)

from earshot.defaults import TEST_NEGATIVES
from earshot.operators.interactions import PAIR_KEYS, weighted_pairs
from earshot.operators.skew import lookup
from earshot.sources.rating_files import (
    NEGATIVE_FILE,
    TEST_FILE,
    TRAIN_FILE,
    Dataset,
    filter_valid_lines,
    stripped_line,
)

# Expected columns of each rating file. The timestamp is optional, and `negatives` covers all remaining fields.
FILE_COLUMNS = {
    TRAIN_FILE: ("user_id", "song_id", "rating", "timestamp"),
    TEST_FILE: ("user_id", "song_id"),
    NEGATIVE_FILE: ("user_id", "negatives"),
}

_INTEGER_PATTERN = "-?[0-9]{1,18}"


def find_invalid_lines(
    parsed: DataFrame, n_negatives: int = TEST_NEGATIVES
) -> DataFrame:
    """Return `file_name, line_no, problem` for parsed lines that would break or distort an evaluation.

    Test and negatives lines are joined on `line_no`. The problem is the first match among
    'malformed', 'unpaired', 'other_user' and 'not_<n_negatives>' (wrong list length).
    """
    malformed = parsed.filter(~col("good")).select(
        "file_name", "line_no", lit("malformed").alias("problem")
    )
    test_lines = filter_valid_lines(parsed, TEST_FILE).select(
        "line_no", col("user_id").alias("tested")
    )
    negative_lines = filter_valid_lines(parsed, NEGATIVE_FILE).select(
        "line_no", "user_id", size("negatives").alias("length")
    )
    joined = test_lines.join(negative_lines, "line_no", "full").select(
        when(isnull("user_id"), TEST_FILE).otherwise(NEGATIVE_FILE).alias("file_name"),
        "line_no",
        when(isnull("user_id") | isnull("tested"), "unpaired")
        .when(col("user_id") != col("tested"), "other_user")
        .when(col("length") != n_negatives, f"not_{n_negatives}")
        .alias("problem"),
    )
    return malformed.union(joined.filter(isnotnull("problem")))


def column_types(lines: DataFrame) -> DataFrame:
    """Infer and validate the type of each column in `FILE_COLUMNS` from `file_name, line` rows.

    Columns: `file_name, column_name`, the counts `missing, integers, decimals, texts`, the widest
    `found_type`, and `fits`, which is true if no required field is missing and all values are integers.
    """
    file_name = col("file_name")
    field = col("field")
    schemas = create_map(
        *(
            lit(part)
            for name, columns in FILE_COLUMNS.items()
            for part in (name, list(columns))
        )
    )
    columns = schemas[file_name]
    is_negative_file = file_name == NEGATIVE_FILE
    padded = split(concat(stripped_line(), repeat(lit("\t"), size(columns))), "\t")
    field_values = when(is_negative_file, split(stripped_line(), "\t")).otherwise(
        F.slice(padded, 1, size(columns))
    )
    non_empty_lines = lines.filter(
        file_name.isin(*FILE_COLUMNS) & (stripped_line() != "")
    )
    field_type = (
        when(field == "", "missing")
        .when(field.rlike(rf"\A{_INTEGER_PATTERN}\z"), "integers")
        .when(field.rlike(rf"\A{_INTEGER_PATTERN}\.[0-9]+\z"), "decimals")
        .otherwise("texts")
    )
    column_name = columns[least("place", size(columns) - 1)].alias("column_name")
    fields = non_empty_lines.select(
        file_name, posexplode(field_values).alias("place", "field")
    )
    expected_columns = lines.sparkSession.tvf.explode(schemas).select(
        "key", explode("value"), lit(None)
    )
    typed_fields = fields.select(
        file_name, column_name, field_type.alias("kind")
    ).union(expected_columns)
    count_exprs = (
        count_if(col("kind") == name).alias(name)
        for name in ("missing", "integers", "decimals", "texts")
    )
    counts = typed_fields.groupBy("file_name", "column_name").agg(*count_exprs)
    return counts.selectExpr(
        "*",
        "CASE WHEN texts > 0 THEN 'string' WHEN decimals > 0 THEN 'double' WHEN integers > 0 THEN 'bigint' "
        "ELSE 'empty' END AS found_type",
        "decimals = 0 AND texts = 0 AND (missing = 0 OR column_name = 'timestamp') AS fits",
    )


def find_unmatched_users(test: DataFrame, negatives: DataFrame) -> DataFrame:
    """Return `user_id, problem, test_item, negatives` for users with a test item but no negatives, or vice versa."""
    negative_counts = negatives.groupBy("user_id").count()
    return (
        test.join(negative_counts, "user_id", "full")
        .filter(isnull("item_id") | isnull("count"))
        .select(
            "user_id",
            when(isnull("count"), "no_negatives")
            .otherwise("no_test_item")
            .alias("problem"),
            col("item_id").alias("test_item"),
            coalesce("count", lit(0)).alias("negatives"),
        )
    )


def find_invalid_negative_lists(
    dataset: Dataset, n_negatives: int = TEST_NEGATIVES
) -> DataFrame:
    """Find negative lists that are not exactly `n_negatives` distinct catalog items outside the user's train and test data.

    Columns: `user_id, negatives, repeats, heard, not_in_catalog, has_test_item`.
    """

    def tag_source(df: DataFrame, source: str) -> DataFrame:
        return df.select(*PAIR_KEYS, lit(source).alias("source"))

    source = col("source")
    tagged = (
        tag_source(dataset.negatives, "list")
        .union(tag_source(dataset.train, "train"))
        .union(tag_source(dataset.test, "test"))
    )
    per_pair = tagged.groupBy(*PAIR_KEYS).agg(
        count_if(source == "list").alias("entries"),
        bool_or(source == "train").alias("is_heard"),
        bool_or(source == "test").alias("is_test"),
    )
    catalog = dataset.train.select("item_id").distinct().withColumn("known", lit(True))
    per_user = (
        lookup(per_pair.filter(col("entries") > 0), catalog, "item_id")
        .groupBy("user_id")
        .agg(
            F.sum("entries").alias("negatives"),
            F.sum(col("entries") - 1).alias("repeats"),
            count_if("is_heard").alias("heard"),
            count_if(isnull("known")).alias("not_in_catalog"),
            bool_or("is_test").alias("has_test_item"),
        )
    )
    n_violations = col("repeats") + col("heard") + col("not_in_catalog")
    return per_user.filter(
        (col("negatives") != n_negatives) | (n_violations > 0) | col("has_test_item")
    )


def check_leakage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count each test pair's `leaked_rows` in the training set, and the training data that remains without them.

    The remaining data is reported as the user's `other_items` and the item's `other_listeners`.
    """
    pairs = weighted_pairs(train)
    item_counts = pairs.groupBy("user_id").agg(count("weight").alias("items"))
    listener_counts = pairs.groupBy("item_id").agg(count("weight").alias("listeners"))
    joined = (
        lookup(test, listener_counts, "item_id", rescan=True)
        .join(pairs, PAIR_KEYS, "left")
        .join(item_counts, "user_id", "left")
    )

    def exclude_leaked_pair(count_col: str) -> Column:
        return coalesce(count_col, lit(0)) - isnotnull("weight").cast("bigint")

    return joined.select(
        *PAIR_KEYS,
        coalesce("weight", lit(0)).alias("leaked_rows"),
        exclude_leaked_pair("items").alias("other_items"),
        exclude_leaked_pair("listeners").alias("other_listeners"),
    )


def find_model_id_mismatches(
    dataset: Dataset,
    user_vectors: DataFrame,
    song_vectors: DataFrame,
    song_index: DataFrame,
) -> DataFrame:
    """Return `table_name, id, problem, uses` for ids that are 'missing' from a model table or 'unused' by the dataset."""

    def find_mismatches(table_name: str, table: DataFrame, key: str) -> DataFrame:
        id_counts = (
            reduce(DataFrame.union, (df.select(key) for df in dataset))
            .groupBy(key)
            .count()
        )
        joined = id_counts.join(
            table.select(key, lit(True).alias("stored")), key, "full"
        )
        return joined.filter(isnull("stored") | isnull("count")).select(
            lit(table_name).alias("table_name"),
            col(key).alias("id"),
            when(isnull("stored"), "missing").otherwise("unused").alias("problem"),
            coalesce("count", lit(0)).alias("uses"),
        )

    return (
        find_mismatches("user_vectors", user_vectors, "user_id")
        .union(find_mismatches("song_vectors", song_vectors, "item_id"))
        .union(find_mismatches("song_index", song_index, "item_id"))
    )


def find_pairs_missing_vectors(
    pairs: DataFrame, user_vectors: DataFrame, song_vectors: DataFrame
) -> DataFrame:
    """Return the `user_id, item_id` rows that cannot be scored because a user or item embedding is missing."""
    joined = lookup(
        pairs.select(*PAIR_KEYS),
        user_vectors.select("user_id", lit(True).alias("has_user")),
        "user_id",
    )
    joined = lookup(
        joined, song_vectors.select("item_id", lit(True).alias("has_item")), "item_id"
    )
    return joined.filter(isnull("has_user") | isnull("has_item")).select(*PAIR_KEYS)

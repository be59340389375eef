"""Queries on the raw exports: merging, profiling, sampling and encoding plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from earshot.operators import encoding, metadata, profiling, sampling
from earshot.plans import prepare, preprocess
from earshot.queries import shared_sql as sql
from earshot.sources.csv_files import write_csv
from earshot.sources.storage import join_path, scratch_path
from earshot.sources.tables import read_table, read_tables

# Number of entries to preview from each id mapping.
MAPPING_PREVIEW = 10


def merged_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Join each play to all metadata rows for its song and drop duplicate rows."""
    return metadata.merge_metadata(*read_tables(spark, folder, "plays", "songs"))


MERGED_PLAYS_SQL = f"WITH {sql.MERGED} SELECT * FROM merged"


def preprocess_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Run the preprocessing job from CSV exports to CSV output and return the merged table."""
    exports_folder = scratch_path(spark, "exports")
    preprocess.write_exports(
        *read_tables(spark, folder, "plays", "songs"), exports_folder
    )
    return preprocess.preprocess(
        spark, exports_folder, scratch_path(spark, "preprocessed")
    ).merged


PREPROCESS_PLAYS_SQL = MERGED_PLAYS_SQL


def analyze_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Compare user, song and interaction counts between the merged CSV and its sample."""
    output_folder = scratch_path(spark, "preprocessed")
    preprocess.write_merged(merged_plays(spark, folder), output_folder)
    return preprocess.analyze(spark, output_folder)


def approx_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of users, songs and user-song pairs in a single scan of the plays."""
    return profiling.estimated_profile(read_table(spark, folder, "plays"))


def missing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each column of the plays and songs exports."""
    return preprocess.export_null_counts(*read_tables(spark, folder, "plays", "songs"))


MISSING_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count({column}) AS null_rows FROM {table}"""
    for table, columns in (
        ("plays", "user_id song_id listen_count"),
        ("songs", "song_id title artist_name album release_year"),
    )
    for column in columns.split()
)


def metadata_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find played songs with no metadata, or with multiple metadata rows that cause join fan-out."""
    return metadata.audit_metadata_join(*read_tables(spark, folder, "plays", "songs"))


METADATA_MATCH_AUDIT_SQL = """
WITH played AS (SELECT song_id, count(*) AS play_rows FROM (SELECT DISTINCT * FROM plays) GROUP BY ALL),
described AS (SELECT song_id, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM songs) GROUP BY ALL)
SELECT p.song_id, if(n IS NULL, 'no_metadata', 'multiplied') AS problem, play_rows, coalesce(n, 0) AS variants,
    play_rows * coalesce(n, 1) AS merged_rows
FROM played p LEFT JOIN described d ON p.song_id IS NOT DISTINCT FROM d.song_id WHERE n IS DISTINCT FROM 1"""


def first_row_per_song(spark: SparkSession, folder: str) -> DataFrame:
    """Build the title lookup table from the first metadata row of each played song."""
    return metadata.get_played_song_metadata(
        *read_tables(spark, folder, "plays", "songs")
    )


FIRST_ROW_PER_SONG_SQL = f"""
WITH {sql.FIRST_SONG_ROWS}
SELECT song_id, title, artist_name, album, release_year
FROM (SELECT DISTINCT song_id FROM plays WHERE song_id IS NOT NULL) LEFT JOIN first_rows USING (song_id)"""


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five songs in the merged table by total listen count."""
    totals = metadata.merged_song_totals(*read_tables(spark, folder, "plays", "songs"))
    return profiling.get_top_songs(totals).drop("rows")


TOP_SONGS_SQL = f"""
WITH {sql.MERGED}
SELECT row_number() OVER (ORDER BY listens DESC, title, artist_name) AS rank, *
FROM (SELECT title, artist_name, sum(coalesce(listen_count, 0))::BIGINT AS listens
      FROM merged WHERE title IS NOT NULL AND artist_name IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 5"""


def sample_merged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly 10,000 merged rows."""
    return sampling.sample_rows(merged_plays(spark, folder))


def top_songs_from_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sample to CSV and return its top five songs by listen count as a quick estimate."""
    sample = write_csv(
        sample_merged_rows(spark, folder),
        join_path(scratch_path(spark, "sample"), preprocess.SAMPLE_FILE),
    )
    return profiling.get_top_songs(sample).withColumnRenamed("rows", "sample_rows")


def interactions_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Count merged rows and distinct songs per user."""
    return profiling.user_activity(merged_plays(spark, folder))


INTERACTIONS_PER_USER_SQL = f"""
WITH {sql.MERGED}
SELECT user_id, count(song_id) AS interactions, count(DISTINCT song_id) AS songs
FROM merged WHERE user_id IS NOT NULL GROUP BY ALL"""


def id_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the mappings from dense indices to user and song ids."""
    return prepare.write_mappings(
        read_table(spark, folder, "plays"), scratch_path(spark, "mappings")
    ).stacked()


ID_MAPPINGS_SQL = f"WITH {sql.MAPPINGS} SELECT * FROM mappings"


def preview_id_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and first 10 entries of each id mapping."""
    return encoding.preview(
        encoding.build_mappings(read_table(spark, folder, "plays")), MAPPING_PREVIEW
    )


PREVIEW_ID_MAPPINGS_SQL = f"""
WITH {sql.MAPPINGS}
SELECT kind, count(*) OVER (PARTITION BY kind) AS entries, idx, original FROM mappings QUALIFY idx < 10"""


def encode_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the merged rows as integer user and item indices with an implicit rating of 1."""
    plays = read_table(spark, folder, "plays")
    return encoding.encode_ratings(
        merged_plays(spark, folder), encoding.build_mappings(plays), source=plays
    )


ENCODE_RATINGS_SQL = f"""
WITH {sql.MERGED}, {sql.MAPPINGS}
SELECT coalesce(u.idx, -1) AS user_id, coalesce(s.idx, -1) AS item_id, 1 AS rating
FROM merged m
LEFT JOIN mappings u ON u.kind = 'user' AND u.original = m.user_id
LEFT JOIN mappings s ON s.kind = 'song' AND s.original = m.song_id"""


def prepare_model_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the id mappings and rating files from the merged CSV and summarize them per user."""
    data_folder = scratch_path(spark, "prepared")
    write_csv(
        merged_plays(spark, folder),
        join_path(data_folder, preprocess.MERGED_FILE),
        compressed=True,
    )
    prepare.prepare(spark, data_folder, data_folder)
    return prepare.describe_users(spark, data_folder)


def leave_one_out_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write a split that holds each user's test song out of the training set and summarize it per user."""
    return prepare.split_plays(
        read_table(spark, folder, "plays"), scratch_path(spark, "split")
    )


def ingest_plays_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw plays file, returning typed values for valid records and a quarantine reason for the rest."""
    lines = read_table(spark, folder, "file_lines").filter(
        col("file_name") == preprocess.PLAYS_FILE
    )
    valid, quarantined = preprocess.ingest_play_lines(
        lines, scratch_path(spark, "ingested")
    )
    records = valid.withColumn("status", lit("ok")).unionByName(
        quarantined, allowMissingColumns=True
    )
    return records.select("line_no", "status", "user_id", "song_id", "listen_count")


_CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*)'

INGEST_PLAYS_CSV_SQL = f"""
WITH records AS (
    SELECT line_no, regexp_replace(line, '\\r$', '') AS record FROM file_lines
    WHERE file_name = 'plays.csv' AND record NOT IN ('', 'user_id,song_id,listen_count')),
split AS (
    SELECT line_no, '^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$' AS shape, regexp_matches(record, shape) AS well_formed,
        [regexp_extract(record, shape, 1), regexp_extract(record, shape, 2), regexp_extract(record, shape, 3)] AS raw
    FROM records),
unquoted AS (SELECT *, [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields FROM split)
SELECT line_no,
    CASE WHEN NOT well_formed THEN 'bad_fields'
         WHEN NOT regexp_full_match(fields[3], '-?[0-9]{{1,18}}') THEN 'bad_count' ELSE 'ok' END AS status,
    if(status = 'ok', fields[1], NULL) AS user_id, if(status = 'ok', fields[2], NULL) AS song_id,
    if(status = 'ok', try_cast(fields[3] AS BIGINT), NULL) AS listen_count
FROM unquoted"""

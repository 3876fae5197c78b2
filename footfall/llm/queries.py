"""Predefined queries that run the text operators on a directory of tables with production settings.

Each query takes ``(spark, data_dir)``. Large operator outputs are reported as digests. The ``*_SQL``
constant next to a query is its DuckDB SQL equivalent; the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.chat import ChatTemplate, format_conversations, loss_text
from footfall.llm.common.tokens import tokenizer_file
from footfall.llm.decontamination import find_contamination
from footfall.llm.html.extraction import extract_main_text, train_labeller
from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.packing import split_into_pieces, assign_sequences
from footfall.llm.quality import score_quality
from footfall.llm.sharding import assign_shards
from footfall.llm.simhash import near_duplicate_groups
from footfall.llm.substring_dedup import remove_repeated_substrings
from footfall.llm.token_store import read_token_store, write_token_store
from footfall.sources.tables import read_table
from footfall.storage.workspace import working_folder

SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
END_ID, SEQUENCE_TOKENS = 2, 1024
STORE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
REPEAT_WORDS = 20


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight size-balanced shards, clustered for metadata pruning."""
    plan = assign_shards(
        read_table(spark, data_dir, "documents"), SHARD_DIMENSIONS, SHARDS
    )
    # Shards are balanced by bytes, so adding one requires rebalancing the existing shards.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def line_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


LINE_WINDOW_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number, lead(number, 2) OVER down AS last_number,
           [line, lead(line) OVER down, lead(line, 2) OVER down] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW down AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT doc_id, number, last_number FROM windows WHERE last_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(number, last_number)) AS number, true AS removed FROM later
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') END AS text,
       count(line) AS n_lines, count(removed) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, number)
GROUP BY doc_id
"""


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def weak_supervision_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, its probability of being good, and whether it is kept."""
    return score_quality(read_table(spark, data_dir, "documents"))


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations and return counts and digests of the turns and loss text parsed from each sample."""
    samples = format_conversations(turns, template).withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "loss": loss_text(F.col("segments"), template),
        }
    )
    turn_strings = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return samples.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _sha256(F.array_join(turn_strings, "")).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        _sha256(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "n_escaped_turns",
    )


def rans_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as entropy-coded token ids and read back each document's location, size and checksum."""
    path = working_folder(spark, "token-store")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer_file(STORE_TOKENIZER),
        END_ID,
    )
    return (
        read_token_store(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def sum_of_squares_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 1,024-token training sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece with its sequence, its offset and a checksum in place of its token ids."""
    pieces = split_into_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    placements = assign_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
    return placements.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a block labeller trained on this crawl."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_labeller(pages))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and minimum word-level edit distance.

    ``least_edits`` is null if the document contains no benchmark item, or only excerpts.
    """
    results = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("matches").cast("bigint").alias("n_items")
    return results.select(
        "doc_id",
        "contaminated",
        n_items,
        F.array_min("matches.distance").alias("least_edits"),
    )


def doubling_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows seen earlier in the corpus and return per-document counts and a text digest."""
    docs = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), REPEAT_WORDS
    )
    clean_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(clean_text).alias("kept_sha256"),
        "longest_repeat",
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)

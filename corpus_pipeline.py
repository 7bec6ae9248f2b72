"""Pipeline from raw documents to packed training sequences. Part of :mod:`vouchlens.llm`.

Each stage takes the Spark session, the output of the previous stage, and the input directory.
All stages except the last preserve the input columns, regardless of their names. No stage
truncates long texts, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.llm.expressions import split_words
from vouchlens.llm.line_dedup import drop_repeated_lines
from vouchlens.llm.near_duplicates import drop_near_duplicates
from vouchlens.llm.packing import pack_documents
from vouchlens.llm.quality import QualityRules, extract_domain, drop_low_quality
from vouchlens.llm.queries import BYTE_BPE_FILE, read_table, tokenizer_file
from vouchlens.llm.secret_scan import find_secrets, redact_secrets
from vouchlens.workspace import RollingCheckpoint, temporary_pins


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts are dropped as too short. If ``source`` is null or the column is missing,
    the document is evaluated on its own. IDs are ignored, so duplicate rows get the same result.
    """
    host = (
        extract_domain(F.col("source").cast("string"))
        if "source" in docs.columns
        else F.lit(None)
    )
    return drop_low_quality(docs, host)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in an earlier document, then drop documents that became too short.

    Documents with no lines removed are kept, even if the text is null or empty. Rows with the same
    ID, including duplicate rows, are not deduplicated against each other. Null IDs sort last.
    """
    is_long_enough = F.size(split_words(F.col("text"))) >= QualityRules.min_words
    deduped_df = drop_repeated_lines(_stash_input_columns(docs))
    return _restore_input_columns(
        deduped_df.filter((F.col("n_dropped") == 0) | is_long_enough)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id.

    Documents are near duplicates if they are so now, or were so in the input folder, before they
    lost the lines that they shared. Of repeated rows, or copies with tied ids, one stays; a null id
    loses to any other. A null or empty text is a copy of nothing and stays.
    """
    return drop_near_duplicates(docs, earlier=read_table(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder.

    All rows are kept, including duplicates and rows with null IDs. Null and empty texts are
    unchanged.
    """
    return _restore_input_columns(
        redact_secrets(find_secrets(_stash_input_columns(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces, with their token IDs, into 1024-token sequences.

    All rows are packed, including duplicates and rows with null IDs. Long texts are split into
    multiple pieces. A null or empty text produces only the end-of-document token.
    """
    pieces_df = pack_documents(docs, tokenizer_file(BYTE_BPE_FILE))
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    df = read_table(spark, sf_dir)
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        with temporary_pins():
            df = checkpoint.pin(stage(spark, df, sf_dir))
    return df


def _stash_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("given")
    )


def _restore_input_columns(df: DataFrame) -> DataFrame:
    """Restore the input columns with the updated text, recomputing ``n_chars`` if present."""
    input_struct = F.col("given").withField("text", F.col("text"))
    if "n_chars" in df.schema["given"].dataType.names:
        input_struct = input_struct.withField("n_chars", F.length("text").cast("long"))
    return df.select(input_struct.alias("given")).select("given.*")

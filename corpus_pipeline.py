"""Pipeline from raw documents to packed training sequences: quality filtering, deduplication, decontamination, packing.

Every stage takes ``(spark, docs, data_dir)``. All stages except the last return the retained rows with the input
columns. The first stage drops rows with a null id or no words, and the second drops duplicate rows. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.packing import pack_pieces
from tallymill.llm.quality import drop_low_quality
from tallymill.llm.repeats import drop_duplicate_passages
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.tables import is_held_out, read_corpus_table
from tallymill.llm.tokens import tokenize_into_pieces
from tallymill.sources.filesystem import list_subfolders_with_marker
from tallymill.sources.tables import write_table
from tallymill.sources.workspace import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. One in five labels is held out so the filter can be evaluated."""
    return drop_low_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(5))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50+ words from all but their first document; drop documents left with no words."""
    deduped = drop_duplicate_passages(docs, min_words=50)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack the pieces, with their token ``ids``, into 1024-token sequences."""
    packed = pack_pieces(tokenize_into_pieces(docs, capacity=1024), 1024).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``. Each stage writes a Parquet table that the next reads.

    Set ``after`` to a stage already completed in ``out_dir`` to run only the later stages. Use this to resume an
    interrupted run, or to apply a new benchmark without repeating deduplication.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    stage_names = [name for name, _ in STAGES]
    if after is None:
        docs = read_corpus_table(spark, sf_dir, "documents")
        stages = STAGES
    elif after in stage_names and after in list_subfolders_with_marker(
        spark, output_dir, "_SUCCESS"
    ):
        docs = spark.read.parquet(f"{output_dir}/{after}")
        stages = STAGES[stage_names.index(after) + 1 :]
    else:
        raise ValueError(f"{output_dir} holds no completed stage called {after}.")
    for name, stage in stages:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs

"""Jobs that run each operator on its full input table. Texts and ids are hashed so runs are cheap to compare."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from tallymill.llm import (
    decontamination,
    html_text,
    quality,
    repeats,
    search,
    sharding,
    simhash,
)
from tallymill.llm.language_model import LanguageModel
from tallymill.llm.packing import pack_pieces
from tallymill.llm.tables import select_document_texts, is_held_out, read_corpus_table
from tallymill.llm.token_files import write_token_files
from tallymill.llm.tokens import tokenize_into_pieces
from tallymill.sources.workspace import materialize, resolve_output_folder


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents into as few training sequences as possible and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, capacity=capacity, tokenizer_file=tokenizer_file
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 8, out_dir: str | None = None
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size; ``slot`` is a document's position in its shard.

    The slot map is saved under ``slot_map``. Rerunning with the same ``out_dir`` rebalances it, moving few documents.
    """
    records = sharding.documents_to_records(
        select_document_texts(read_corpus_table(spark, data_dir, "documents"))
    )
    records = materialize(
        records.withColumn("text_crc32", crc32(col("text").cast("binary"))).drop("text")
    )
    slot_map = sharding.update_slot_map(
        records, f"{resolve_output_folder(spark, out_dir)}/slot_map", n_shards=n_shards
    )
    return sharding.add_shard_positions(
        sharding.assign_shards(records, slot_map)
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a language model on 90% of the documents and score all of them. Save the model if ``out_dir`` is set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(10)
    model = LanguageModel.train(docs.filter(~held_out))
    if out_dir:
        model.save(out_dir)
    extra_columns = {
        "held_out": held_out,
        "train_tokens": lit(model.counts.totals["tokens"]).cast("long"),
    }
    scores = model.score(docs).withColumns(extra_columns)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each embedding whose id is divisible by ``query_every``."""
    embeddings = search.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search.top_inner_products(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, k
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_matrices(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
    out_dir: str | None = None,
    as_table: bool = False,
) -> DataFrame:
    """Write all documents as packed token id matrices and return an index of piece locations."""
    docs = read_corpus_table(spark, data_dir, "documents")
    folder = resolve_output_folder(spark, out_dir)
    index = write_token_files(
        docs,
        folder,
        capacity=capacity,
        tokenizer_file=tokenizer_file,
        as_table=as_table,
    )
    return index.withColumn("folder", lit(folder))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and all visible text from every web page."""
    return html_text.extract_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 13
) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and flag contaminated documents."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.benchmark_overlap(
        docs, benchmark, window_words=window_words
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove passages duplicated from earlier documents, and return word counts and a hash of the remaining text."""
    docs = select_document_texts(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    deduplicated = repeats.remove_duplicate_passages(docs, min_words=min_words)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_quality(
    spark: SparkSession, data_dir: str, reject_share: float | None = None
) -> DataFrame:
    """Train a quality classifier on 80% of the labeled documents and score all documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = quality.score_quality(
        docs, labels.filter(~is_held_out(5)), reject_share=reject_share
    )
    return scores.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )

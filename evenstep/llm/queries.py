"""Predefined jobs over the ``documents``, ``pages``, ``benchmark`` and ``embeddings`` tables in a data directory.

Each job applies one operator to a whole table. Large operator outputs are reported as digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenstep.functions.sql import double, double_array
from evenstep.llm import (
    bpe,
    collocations,
    decontamination,
    exact_dedup,
    jaccard,
    packing,
    pitman_yor,
    quality,
    sharding,
    style_tree,
    url_filter,
    warc,
    whitening,
)
from evenstep.llm.frames import store
from evenstep.workspace import new_temp_path

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id, url, html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return style_tree.extract_main_text(read_pages(spark, data_dir))


def near_duplicates(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity of at least 0.85."""
    config = jaccard.Similarity(shingle_words=4, threshold=0.85)
    return jaccard.find_near_duplicates(
        read_documents(spark, data_dir), config, count_links
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, what the line filters remove from it, and whether it is kept."""
    return quality.evaluate_documents(read_documents(spark, data_dir)).drop(
        "clean_text"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out one seventh of the documents."""
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 7 <=> 2")
    scores = pitman_yor.score_documents(
        read_documents(spark, data_dir), is_training=~is_held_out
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, partitioned by language, source and length."""
    assignments = sharding.assign_shards(
        read_documents(spark, data_dir), ["lang", "source", "n_chars"], n_shards=24
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def build_url_list(blocked_urls: DataFrame) -> url_filter.UrlList:
    """Build a ``UrlList`` from ``URL_RULES`` and ``blocked_urls``. The blocklist applies only if no rule matches."""
    rows = ", ".join(map(str, URL_RULES))
    return url_filter.UrlList.of(
        blocked_urls.sparkSession.sql(f"VALUES {rows} AS rules(host, path, verdict)"),
        blocked_urls,
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, list_dir: str | None = None
) -> DataFrame:
    """Check each page's URL against the ``UrlList`` stored in ``list_dir``, or against ``URL_RULES`` by default."""
    empty_urls = spark.sql("SELECT string(NULL) AS url WHERE false")
    url_list = (
        url_filter.UrlList.load(spark, list_dir)
        if list_dir
        else build_url_list(empty_urls)
    )
    return url_filter.evaluate_urls(read_pages(spark, data_dir), url_list)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    ranks = bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), ranks), ranks
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, whether it is kept, and a digest of its normalised text."""
    return exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir), with_sha256=True
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into power-of-two token chunks and return each chunk's packed sequence and token id checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    tokenized = packing.tokenize(
        read_documents(spark, data_dir), tokenizer_path, END_ID, by_word=True
    )
    chunks = packing.decompose(tokenized, SEQUENCE_LENGTH)
    sequences = packing.bucket_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "slot",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata."""
    files = warc.write_archives(
        read_pages(spark, data_dir), output_dir or new_temp_path(spark, "archives")
    )
    return warc.build_catalog(warc.read_archives(files)).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "refers_to",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_leaks(
        read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert embeddings to fixed point, add a large offset, and return the top eight whitened components of each.

    ``deviation`` is the exact squared distance from the mean, times n squared; it is null if it overflows a long.
    Values outside the fixed-point range are clamped.
    """
    fixed = f"transform(embedding, c -> least(floor(1024 * double(c)), {2**63 - 1 - 100_000}) + 100000) AS embedding"
    valid_embeddings = whitening.usable(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
    vectors = store(valid_embeddings.selectExpr("vec_id", fixed), "fixed-point-vectors")
    model = whitening.fit(vectors, n_components=8)
    sums = (
        vectors.selectExpr("posexplode(embedding)")
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28)")))
    )
    # Split each sum into n * quotient + remainder so that only the difference itself can overflow.
    mean_parts = [
        divmod(int(total), model.n_vectors) for _, total in sorted(sums.collect())
    ] or [(0, 0)]
    quotients, remainders = (
        f"array({', '.join(f'{value}L' for value in values)})"
        for values in zip(*mean_parts)
    )
    diff = f"try_subtract(try_multiply(try_subtract(x, {quotients}[i]), {model.n_vectors}L), {remainders}[i])"
    sum_sq = f"aggregate(transform(embedding, (x, i) -> {diff}), 0L, (sum, d) -> try_add(sum, try_multiply(d, d)))"
    whitened = model.apply(vectors).selectExpr(
        "vec_id", f"{sum_sq} AS deviation", "whitened"
    )
    components = whitened.selectExpr("*", "posexplode_outer(whitened)")
    return components.selectExpr(
        "vec_id",
        "pos + 1 AS component",
        f"{model.n_vectors}L AS n",
        "deviation",
        "col AS whitened",
        f"double(get({double_array(model.explained)}, pos)) AS explained",
        f"{double(model.identity_error)} AS identity_error",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two to four words for each language."""
    return collocations.select_top_phrases(
        collocations.find_phrases(read_documents(spark, data_dir)), n_best=2000
    )

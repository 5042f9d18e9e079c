"""Language-agnostic detection of boilerplate lines shared by many unrelated documents, using only Spark SQL.

Document frequency alone is not enough: every line of a heavily duplicated text is frequent, so filtering on it would
remove that text entirely. Each occurrence therefore also has a context fingerprint, ``setting``: the prefix hash of
another line in its document, sampled by a weighted MinHash that favours long lines. Most near-duplicates share a
fingerprint, while unrelated documents do not.

Only hashes are shuffled, and they are aggregated in stages, so very frequent lines do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenstep.functions.sql import named_exprs
from evenstep.llm.frames import salted_join, store

_WHITESPACE = " \t\v\f\r"
_PREFIX_CHARS = 24


def text_hash(text: Column) -> Column:
    """Return the hash that identifies a document in ``shared_lines``."""
    return F.xxhash64(text)


def line_hash(line: Column) -> Column:
    """Return the hash that identifies a line in ``shared_lines``, ignoring leading and trailing whitespace."""
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))


def _line_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` of each ``document``, with its context fingerprint in ``setting``."""

    def with_sampling_key(line: Column) -> Column:
        prefix_hash = F.crc32(F.left(line, F.lit(_PREFIX_CHARS)))
        sampling_key = -F.ln((prefix_hash + 1) / 2**32) / F.pow(F.octet_length(line), 2)
        return F.struct(
            sampling_key, prefix_hash.alias("opening"), F.xxhash64(line).alias("line")
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    ranked = F.sort_array(
        F.transform(F.array_distinct(F.array_remove(trimmed, "")), with_sampling_key)
    )
    # Wrap the array in a generator so Spark sorts it once instead of once per reference.
    documents = texts.select(
        text_hash(F.col("text")).alias("document"),
        F.explode(F.array(ranked)).alias("drawn"),
    )
    prefix_exprs = (f"get(drawn, {i}).opening AS opening_{i}" for i in (0, 1))
    hashed = documents.selectExpr("document", *prefix_exprs, "drawn.line AS lines")
    lines = hashed.selectExpr("*", "posexplode(lines) AS (place, line)")
    return lines.selectExpr(
        "document", "line", "if(place = 0, opening_1, opening_0) AS setting"
    )


def shared_lines(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return each ``document`` whose ``text`` contains boilerplate, with the hashes of those lines in ``shared``.

    A boilerplate line occurs in at least ``min_documents`` distinct texts, with at most half in any one context.
    """
    occurrences = store(_line_occurrences(texts).distinct(), "line-occurrences")
    context_counts = occurrences.groupBy("line", "setting").count()
    line_stats = context_counts.groupBy("line").agg(
        *named_exprs(n_documents="sum(count)", n_alike="max(count)")
    )
    boilerplate = store(
        line_stats.filter(
            f"n_documents >= {min_documents} AND 2 * n_alike <= n_documents"
        ),
        "shared-lines",
    )
    matches = salted_join(occurrences, boilerplate, "line", "document")
    return matches.groupBy("document").agg(*named_exprs(shared="collect_list(line)"))

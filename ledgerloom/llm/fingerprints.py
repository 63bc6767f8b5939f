"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The number of hashes kept grows with the text, so a fingerprint of a page and
one of a book can be compared: the share of the page's hashes found in the
book's estimates how much of the page the book contains. Fingerprints merge by
union. The smallest hash is always kept, so that short texts have one too.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_OF = 8
HASH_BITS = 40
DIGITS = HASH_BITS // 4
GROUP_DOCUMENTS = 1_000
MAX_GROUPS = 65_536
MAX_QUANTILES = 1_024


def sketch(text: Column) -> Column:
    """The kept hashes of a text in order; null counts as empty.

    A shingle is ``SHINGLE_WORDS`` consecutive words (split at ASCII white
    space); a shorter text is one shingle.
    """
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")), " ")
    # One-element arrays bind the words and the hashes to a name, so that they are computed once.
    hashes = F.transform(F.array(words), lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1))),
        lambda k: F.shiftrightunsigned(F.xxhash64(F.slice(w, k, SHINGLE_WORDS)), 64 - HASH_BITS)))
    kept = F.transform(hashes, lambda h: F.array_union(
        F.array(F.array_min(h)), F.filter(h, lambda x: x < (1 << HASH_BITS) // KEPT_OF)))
    return F.array_sort(kept[0])


def merge(left: Column, right: Column) -> Column:
    """The sketch of two texts taken together, but for the shingles where they meet."""
    both = F.array_union(left, right)
    return F.array_sort(F.array_union(F.array(F.array_min(both)),
                                      F.filter(both, lambda x: x < (1 << HASH_BITS) // KEPT_OF)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has."""
    return F.size(F.array_intersect(part, whole)) / F.size(part)


def likeness(left: Column, right: Column) -> Column:
    """Estimated shared fraction of all shingles of both texts (Jaccard similarity)."""
    shared = F.size(F.array_intersect(left, right))
    return shared / (F.size(left) + F.size(right) - shared)


def as_text(hashes: Column) -> Column:
    """The sketch as text: each hash in hexadecimal digits of fixed width."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), DIGITS, "0")), "")


def id_group(docs: DataFrame, id_col: str = "doc_id") -> Column:
    """A number that rises with the id and splits the documents into groups of bounded size; null ids have -1.

    Groups lie between quantiles of the ids, so that a few far ones don't leave
    the others in one group, and are equal slices between neighbouring quantiles.
    """
    groups = max(1, min(MAX_GROUPS, docs.count() // GROUP_DOCUMENTS))
    parts = min(groups, MAX_QUANTILES)
    limits = docs.agg(F.percentile_approx(id_col, [k / parts for k in range(parts + 1)], 10 * MAX_QUANTILES)).first()[0]
    limits = F.array(*(F.lit(limit).cast("long") for limit in sorted(set(limits or [0]))))
    part = F.greatest(F.size(F.filter(limits, lambda limit: limit <= F.col(id_col))), F.lit(1))
    low, high = F.get(limits, part - 1), F.coalesce(F.get(limits, part), F.get(limits, part - 1) + 1)
    slices = -(-groups // parts)
    place = F.least(F.greatest(F.floor((F.col(id_col) - low) / (high - low) * slices), F.lit(0)), F.lit(slices - 1))
    return F.coalesce(part * slices + place, F.lit(-1)).cast("long")


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` of the document that follows in descending id order; the first follows the last.

    Documents are grouped by id, and the first document of each group is also
    sent, as a guest, to the end of the group before it, so no task sees more than
    its group. Null ids come last.
    """
    group = id_group(docs, id_col)
    # At most MAX_GROUPS + 1 rows: the largest id of each group and the group that needs it.
    order = Window.orderBy("group")
    firsts = docs.groupBy(group.alias("group")).agg(F.max(id_col).alias("first_id"))
    hosts = firsts.select("first_id", "group", F.coalesce(F.lead("group").over(order), F.min("group").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("host"))
    hosts = hosts.select(F.col("group").alias("of_group"), "first_id", "host")
    placed = docs.withColumn("group", group).join(
        F.broadcast(hosts), (F.col("group") == F.col("of_group")) & F.col(id_col).eqNullSafe(F.col("first_id")), "left")
    own, guest = (F.struct(F.lit(k).alias("guest"), F.col(c).alias("at")) for k, c in ((0, "group"), (1, "host")))
    places = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, guest))
    placed = placed.select(*docs.columns, F.inline(places))
    in_group = Window.partitionBy("at").orderBy("guest", F.col(id_col).desc_nulls_last(), *columns[:1])
    return placed.select("*", *(F.lead(c).over(in_group).alias(f"next_{c}") for c in columns)).where("guest = 0").drop(
        "guest", "at")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, and again after its last third is replaced by the start of the next document.

    Columns: doc_id, n_chars, edited_text, hashes, edited_hashes, next_hashes.
    Null text is empty. With one document only, that document is its own next.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = with_next(texts.withColumn("hashes", sketch(F.col("text"))), ["text", "hashes"])
    length = F.length("text")
    cut = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    return texts.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited_text"), "hashes",
                        "next_hashes").withColumn("edited_hashes", sketch(F.col("edited_text")))

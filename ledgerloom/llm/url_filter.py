"""Which URLs to crawl or keep: rules first, then a character model of what the rules accept and reject.

Two Markov models of variable order, one of accepted and one of rejected URLs,
give the next byte after up to four earlier ones. Where a context is rare they
lean on its ending (``PRIOR`` times the shorter context's estimate), down to the
byte alone. A URL that no rule fits gets the difference of both log-likelihoods,
divided by its length and compared with a cut that is calibrated on URLs kept
out of the counts.

The difference is a sum of one weight per byte sequence of the URL: what the
sequence changes against its own ending, and what its models give away to other
bytes when it serves as a context. So the finished model is a table of weights.
Those of the most common sequences are a constant that URLs are scored with where
they are read; the sequences that are not among them are looked up in a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import written

LONGEST = 5
PRIOR = 2.0
MOST_WEIGHTS = 10_000
SLOTS = 2**13
END = b"\n"
SLOT = "array<struct<keys: array<bigint>, weights: array<double>>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits URLs of ``host`` and all its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | F.endswith(host, F.lit("." + self.host))) & F.startswith(path, F.lit(self.path))


@dataclass(frozen=True)
class UrlModel:
    """``weights`` is JSON of common byte sequences by slot, ``rarer`` a table (key, weight) of all others.

    URLs that score at least ``cut`` a byte are accepted.
    """

    weights: str
    rarer: DataFrame
    cut: float = 0.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the first ``/``, ``?`` or ``#``, in lower case, and from there to ``?`` or ``#``.

    Both are empty for null and for URLs without ``://``.
    """
    parts = [F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], UPPER, LOWER), parts[1]


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The fitting rule with the longest text as (rule, verdict), or null."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.text), -len(rule.host), rule.text))
    found = [F.when(rule.fits(host, path), F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")))
             for rule in ordered]
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _sequences(url: Column, of: Callable[[Column], Column]) -> Column:
    """What ``of`` makes of all byte sequences of up to ``LONGEST`` bytes of the URL and its end mark; those cut short are null."""

    def part(data: Column, place: Column) -> Column:
        start, size = F.call_function("div", place, F.lit(LONGEST)).cast("int"), place % LONGEST + 1
        return of(F.when(start + size <= F.length(data), F.substring(data, start + 1, size)))

    def parts(data: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.length(data) * LONGEST - 1), lambda place: part(data, place))

    # As an element of an array the bytes are made once and passed on; a column would be copied for each sequence.
    data = F.concat(F.coalesce(url, F.lit("")).cast("binary"), F.lit(END))
    return F.flatten(F.transform(F.array(data), parts))


def counted_sequences(urls: DataFrame) -> DataFrame:
    """(bytes, accepted, rejected) of all byte sequences of ``urls`` (url, accepted)."""
    parts = urls.select("accepted", F.explode(_sequences(F.col("url"), lambda part: part)).alias("bytes"))
    return written(parts.where("bytes IS NOT NULL").groupBy("bytes").agg(F.count_if("accepted").alias("accepted"),
                                              F.count_if(~F.col("accepted")).alias("rejected")), "url_sequences")


def least_times(weights: DataFrame) -> int:
    """How common a sequence must be for at most ``MOST_WEIGHTS`` to be as common."""
    by_times = weights.groupBy("times").agg(F.count("*").alias("rows"))
    at_least = by_times.select("times", F.sum("rows").over(Window.orderBy(F.desc("times"))).alias("rows"))
    least = at_least.where(F.col("rows") <= MOST_WEIGHTS).agg(F.min("times")).first()[0]
    return 2**63 - 1 if least is None else least


def weighed_sequences(counts: DataFrame) -> DataFrame:
    """(bytes, times, weight): how common each sequence is, and what it adds to log P(URL | accepted) - log P(URL | rejected)."""
    given_away = F.log((F.col("rejected") + PRIOR) / (F.col("accepted") + PRIOR))
    single = counts.where(F.length("bytes") == 1)
    total = single.agg(F.sum("accepted").alias("all_accepted"), F.sum("rejected").alias("all_rejected")).first()
    chance = lambda name, all_: (F.col(name) + PRIOR / 256) / F.lit(float((all_ or 0) + PRIOR))
    level = single.select("*", chance("accepted", total[0]).alias("p"), chance("rejected", total[1]).alias("q"))
    level = level.withColumn("gain", F.log(F.col("p") / F.col("q")))
    found = []
    for size in range(1, LONGEST + 1):
        if size > 1:
            context = level.select(F.col("bytes").alias("context"), (F.col("accepted") + PRIOR).alias("all_accepted"),
                                   (F.col("rejected") + PRIOR).alias("all_rejected"))
            ending = level.select(F.col("bytes").alias("ending"), F.col("p").alias("short_p"), F.col("q").alias("short_q"))
            level = (counts.where(F.length("bytes") == size)
                     .withColumn("context", F.expr(f"substring(bytes, 1, {size - 1})"))
                     .withColumn("ending", F.expr(f"substring(bytes, 2, {size - 1})"))
                     .join(context, "context").join(ending, "ending")
                     .withColumn("p", (F.col("accepted") + PRIOR * F.col("short_p")) / F.col("all_accepted"))
                     .withColumn("q", (F.col("rejected") + PRIOR * F.col("short_q")) / F.col("all_rejected"))
                     .withColumn("gain", F.log(F.col("p") / F.col("q")) - F.log(F.col("short_p") / F.col("short_q"))
                                 - F.log(F.col("all_rejected") / F.col("all_accepted")))
                     .select("bytes", "accepted", "rejected", "p", "q", "gain"))
        level = written(level, "url_weights")  # both joins of the next size read it
        is_context = F.lit(size < LONGEST) & (F.expr("substring(bytes, -1, 1)") != F.lit(END))
        found.append(level.select("bytes", (F.col("accepted") + F.col("rejected")).alias("times"), (F.col("gain") + F.when(is_context, given_away).otherwise(0.0)).alias("weight")))
    return reduce(DataFrame.unionByName, found)


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(SLOTS)).cast("int")


def as_json(weights: DataFrame) -> str:
    """At most ``MOST_WEIGHTS`` weights as a JSON array of slots, each with the hashes of its sequences."""
    key = F.xxhash64("bytes")
    slots = weights.groupBy(_slot(key).alias("slot")).agg(
        F.array_sort(F.collect_list(F.struct(key.alias("key"), F.round("weight", 4).alias("weight")))).alias("held"))
    every = weights.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    held = every.join(slots, "slot", "left").agg(F.array_sort(F.collect_list(F.struct("slot", "held"))).alias("slots"))
    return held.select(F.to_json(F.transform("slots", lambda one: F.struct(
        one["held"]["key"].alias("keys"), one["held"]["weight"].alias("weights"))))).first()[0]


def score(url: Column, weights: str) -> Column:
    """The difference of both log-likelihoods per byte: above 0 the URL looks more like accepted ones."""
    table = F.from_json(F.lit(weights), SLOT)

    def add(total: Column, key: Column) -> Column:
        slot = F.get(table, _slot(key))
        return total + F.coalesce(F.get(slot["weights"], (F.array_position(slot["keys"], key) - 1).cast("int")), F.lit(0.0))

    return F.aggregate(_sequences(url, F.xxhash64), F.lit(0.0), add) / (F.octet_length(F.coalesce(url, F.lit(""))) + len(END))


def scored(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``urls`` with their ``score`` by all sequences of the model; the rarer ones are looked up once for each distinct URL."""
    url_key = F.xxhash64("url")
    parts = urls.select("url").distinct().select(url_key.alias("url_key"), F.explode(_sequences(F.col("url"), F.xxhash64)).alias("key"))
    # Decimals add up to the same sum in any order.
    more = parts.join(model.rarer, "key").groupBy("url_key").agg(F.sum(F.col("weight").cast("decimal(18,4)")).alias("more"))
    size = F.octet_length(F.coalesce("url", F.lit(""))) + len(END)
    whole = score(F.col("url"), model.weights) + F.coalesce(F.col("more").cast("double"), F.lit(0.0)) / size
    return urls.join(more, url_key == F.col("url_key"), "left").withColumn("score", whole).drop("url_key", "more")


def train(urls: DataFrame, held_out: int = 10) -> UrlModel:
    """Learn from all ``urls`` (url, accepted); one in ``held_out``, chosen by hash, sets the cut instead.

    The cut is where the shares of accepted and rejected URLs on their own side
    add up to most, half way between the scores next to it; of equally good ones,
    that nearest to 0. Without URLs of both
    kinds it is 0, and without any URL everything scores 0 and is accepted.
    """
    is_held = F.pmod(F.xxhash64("url"), F.lit(held_out)) == 0
    weights = written(weighed_sequences(counted_sequences(urls.where(~is_held))), "url_model")
    is_common = F.col("times") >= F.lit(least_times(weights))
    rarer = weights.where(~is_common).select(F.xxhash64("bytes").alias("key"), "weight")
    model = UrlModel(as_json(weights.where(is_common)), rarer)
    step = F.greatest(F.lit(-500), F.least(F.lit(500), F.floor(F.col("score") * 100)))
    steps = scored(urls.where(is_held), model).groupBy(step.alias("step")).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    below, every = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0)) / F.nullif(F.sum(name).over(every), F.lit(0))
    between = (F.col("step") + F.lag("step", 1).over(Window.orderBy("step"))) / 2
    best = steps.select(F.coalesce(between, "step").alias("cut"),
                        F.round(share("rejected", below) - share("accepted", below), 9).alias("gain")).where(
        "gain IS NOT NULL").orderBy(F.desc("gain"), F.abs("cut"), "cut").first()
    return replace(model, cut=best["cut"] / 100 if best else 0.0)


def judge(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict (allow or block) and score.

    The longest rule that fits decides; ``rule`` is its host and path. Other URLs
    are judged by a model of those that rules decide, and have a null ``rule``. Null
    and malformed URLs have an empty host and path and are judged as they stand.
    """
    host, path = host_and_path(F.col(url_col))
    found = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    found = found.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
    model = train(found.where("ruled IS NOT NULL").select("url", (F.col("ruled.verdict") == "allow").alias("accepted")))
    liked = F.when(F.col("score") >= model.cut, "allow").otherwise("block")
    return scored(found, model).select(
        "page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", liked).alias("verdict"), "score")

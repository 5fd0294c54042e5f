"""URL filtering by list and by association rules mined from it.

A list of allowed and blocked site sections decides the URLs it covers. Those
URLs are the labels from which frequent combinations of URL tokens are mined
(FP-growth). Every host label and every folder is a token. Combinations with a
site's name that were almost always blocked decide the URLs that the list leaves
open; anything else is allowed. The name has to matter: if the other tokens alone
were blocked about as often, the combination says nothing about the site and would
only carry the list's verdict on a language or a domain over to other places. A site
blocked in one folder only is no rule for its other folders. The rules are indexed by
their tokens, and a URL follows only those that its own tokens begin, so that no
page is shuffled.

All steps are built-in column functions and the FP-growth of Spark's library.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_PAGES = 20  # labelled URLs that a combination must be found in, however many there are
MIN_CONFIDENCE = 0.9
COMMON_LABELS = ("amp", "blog", "cdn", "forum", "m", "mail", "mobile", "shop", "static", "www")
BLOCKED = "verdict=block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is ``host/path``; it fits subdomains and longer paths."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # a longer one replaces a shorter one
        site, slash, section = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + section)
        found = F.when(fits, rule).otherwise(found)
    return found


def named_tokens(host: Column, path: Column) -> Column:
    """Top-level domain, all other host labels and all folders, each by name, sorted and without repeats."""
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    filled = lambda some: F.filter(some, lambda x: x != "")
    named = lambda name, value: F.concat(F.lit(f"{name}="), value)
    names = F.transform(filled(F.slice(labels, 1, F.size(labels) - 1)),
                        lambda x: F.when(x.isin(*COMMON_LABELS), named("part", x)).otherwise(named("site", x)))
    return F.array_sort(F.array_distinct(F.concat(
        F.transform(filled(F.slice(labels, -1, 1)), lambda x: named("domain", x)), names,
        F.transform(filled(F.slice(parts, 1, F.size(parts) - 1)), lambda x: named("folder", x)))))


def distinct_tokens(baskets: DataFrame, min_pages: int = MIN_PAGES) -> tuple[DataFrame, dict[str, list[str]]]:
    """The baskets with one token for all those of a kind that are always found together, and these tokens by that one.

    A basket of n tokens has 2^n combinations, so a long path that many URLs share could not be mined otherwise.
    Tokens that always come together are in the same combinations: ``rule_index`` puts each in the other's place.
    """
    basket = [F.xxhash64(F.lit(seed), "items").cast("decimal(20,0)").alias(f"h{seed}") for seed in (1, 2)]
    found = baskets.select(F.explode("items").alias("item"), *basket).groupBy("item").agg(
        F.count("*").alias("n"), F.sum("h1").alias("h1"), F.sum("h2").alias("h2")).where(F.col("n") >= min_pages)
    alike = found.groupBy(F.substring_index("item", "=", 1), "n", "h1", "h2").agg(
        F.array_sort(F.collect_list("item")).alias("items")).where(F.size("items") > 1)
    alike = {row["items"][0]: row["items"] for row in alike.select("items").collect()}
    others = [item for items in alike.values() for item in items[1:]]
    return baskets.select(F.filter("items", lambda x: ~x.isin(others)).alias("items")) if others else baskets, alike


def mine_rules(baskets: DataFrame, total: int, min_pages: int = MIN_PAGES,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``items``, ``confidence``, ``support`` and ``elsewhere`` of the combinations that are almost always blocked for
    their site's name.

    baskets: ``total`` rows, one column ``items`` with the tokens of each labelled URL, and the
    label ``BLOCKED`` among them where it was blocked. ``elsewhere`` is the
    confidence of all tokens that the blocked URLs share, without names of sites. It
    must be too low for a rule, and the name must halve the share of URLs allowed.
    """
    schema = "items array<string>, confidence double, support double, elsewhere double"
    if total < min_pages:
        return baskets.sparkSession.createDataFrame([], schema)
    # The share is rounded up to whole baskets; half a basket less keeps it from being rounded to one more.
    model = FPGrowth(itemsCol="items", minSupport=(min_pages - 0.5) / total, minConfidence=min_confidence).fit(baskets)
    named = lambda item: item.startswith("site=")
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select(
        F.array_sort("antecedent").alias("items"), "confidence", "support")
    # What else all URLs have in common that a combination blocked: longer ones with the same support add it.
    longer = rules.select("items", "support", F.explode("items").alias("more")).select(
        F.array_remove("items", F.col("more")).alias("items"), "support", "more").groupBy("items", "support").agg(
        F.collect_set("more").alias("common"))
    whole = F.concat("items", F.coalesce("common", F.array().cast("array<string>")))
    rules = rules.where(F.exists("items", named)).join(longer, ["items", "support"], "left").select(
        "items", "confidence", "support", F.array_sort(F.filter(whole, lambda item: ~named(item))).alias("rest"))
    # Every part of a frequent combination is frequent itself, so its count is there; no tokens at all fit every URL.
    counts = model.freqItemsets.select("items", F.col("freq").cast("double").alias("freq")).unionByName(
        baskets.agg(F.expr("cast(array() as array<string>)").alias("items"), F.count("*").cast("double").alias("freq")))
    every = counts.where(~F.array_contains("items", BLOCKED)).select(F.array_sort("items").alias("rest"), "freq")
    blocked = counts.where(F.array_contains("items", BLOCKED)).select(
        F.array_sort(F.array_remove("items", BLOCKED)).alias("rest"), F.col("freq").alias("blocked"))
    compared = rules.join(every, "rest").join(blocked, "rest").withColumn("elsewhere", F.col("blocked") / F.col("freq"))
    matters = (F.col("elsewhere") < min_confidence) & (1 - F.col("confidence") <= (1 - F.col("elsewhere")) / 2)
    return compared.where(matters).select("items", "confidence", "support", "elsewhere")


def rule_index(rules: DataFrame, alike: dict[str, list[str]]) -> tuple[list[str], list[str]]:
    """Keys of the rules that contain no other rule, and of all that these begin with. No token holds a ``/``.

    alike: by token, all that say the same as it does; a rule holds with each of them.

    A rule without a folder goes if all that it blocked lies in one folder: the rule with that folder says so.
    """
    found = {frozenset(row["items"]): row.support for row in rules.select("items", "support").collect()}
    in_folder = {(items - {item}, support) for items, support in found.items() for item in items
                 if item.startswith("folder=")}
    found = [sorted(items) for items, support in found.items()
             if any(item.startswith("folder=") for item in items) or (items, support) not in in_folder]
    whole, begun = set(), set()
    for items in sorted(found, key=len):
        live = {""}
        for item in items:
            live |= {key for start in live if (key := f"{start}/{item}") in begun}
        if not live & whole:
            for same in product(*(alike.get(item, [item]) for item in items)):
                keys = ["/" + "/".join(sorted(same)[:n]) for n in range(1, len(same) + 1)]
                begun.update(keys)
                whole.add(keys[-1])
    return sorted(whole), sorted(begun)


def fits_rule(tokens: Column, whole: list[str], begun: list[str]) -> Column:
    """Whether sorted tokens contain all those of a rule."""
    if not whole:
        return F.lit(False)
    follow = lambda live, token: F.concat(live, F.filter(
        F.transform(live, lambda start: F.concat_ws("/", start, token)), lambda key: key.isin(begun)))
    return F.exists(F.aggregate(tokens, F.array(F.lit("")), follow), lambda key: key.isin(whole))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``min_support`` of every page.

    rules: verdict (``allow`` or ``block``) by ``host/path``; the longest that
    fits decides. ``rule`` is null where none does; the mined combinations then
    decide. Each was found in ``min_pages`` of the labelled URLs at least, in tables of any size;
    ``min_support`` is the share that these are of all labelled URLs.
    A null URL, or one without ``://``, has an empty host and path and is
    allowed. Null and repeated ids are kept; other columns are left out.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    parts = parts.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    listed = F.when(F.col("rule").isin(blocking), "block").when(F.col("rule").isNotNull(), "allow")
    tokens = named_tokens(F.col("host"), F.col("path"))
    labelled = parts.where(listed.isNotNull()).select(
        F.when(listed == "block", F.array_append(tokens, F.lit(BLOCKED))).otherwise(tokens).alias("items"))
    baskets, alike = distinct_tokens(labelled, min_pages)
    total = labelled.count()
    found = rule_index(mine_rules(baskets, total, min_pages, min_confidence), alike)
    mined = F.when(fits_rule(tokens, *found), "block")
    return parts.withColumn("verdict", F.coalesce(listed, mined, F.lit("allow"))).withColumn(
        "min_support", F.lit(min(min_pages / max(total, 1), 1.0)))

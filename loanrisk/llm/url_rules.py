"""URL filtering by curated rules and by association rules mined from them.

Curated rules block or allow a host with its subdomains and a path below it.
The urls they decide are labelled examples: frequent combinations of url tokens
(host labels, path parts) that go with a verdict
become association rules, pruned by support and confidence, and decide urls
that no curated rule fits. Everything is DataFrame work and runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.session import materialise

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Share of the labelled urls that a combination must occur in.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
#: Tokens in a rule at most.
MAX_TOKENS = 3
#: Rules, or token sets with a verdict, up to which they are sent to every executor; more are joined by shuffling.
BROADCAST_RULES = 100_000


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty if there is no ://."""
    rest = F.substr(url, F.instr(url, "://") + 3)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.when(F.instr(url, "://") > 0, host).otherwise("")


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty if there is no ://."""
    rest = F.substr(url, F.instr(url, "://") + 3)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(F.instr(url, "://") > 0, path).otherwise("")


def curated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (host followed by path, like ``example.net/en/``) that fits, with its verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, below = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + below)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a url: its host labels and the path parts that are not numbers, marked with their kind."""
    labels = F.filter(F.reverse(F.split(host, r"\.")), lambda x: x != "")
    parts = F.filter(F.split(path, "/"), lambda p: (p != "") & ~p.rlike(r"^\d+$"))
    hosts = F.transform(labels, lambda x: F.concat(F.lit("host:"), x))
    paths = F.transform(parts, lambda p: F.concat(F.lit("path:"), p))
    return F.array_distinct(F.concat(hosts, paths))


def inseparable_tokens(labelled: DataFrame, min_support: float) -> DataFrame:
    """(token, members): frequent tokens of ``labelled`` (tokens), each the smallest of those that occur in the same rows only."""
    held = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").alias("row"))
    seen = held.groupBy("token").agg(F.count("row").alias("n"), F.sum(F.col("row").cast("decimal(38,0)")).alias("rows"),
                                     F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("more"))
    return (seen.filter(F.col("n") >= min_support * labelled.count()).groupBy("n", "rows", "more")
            .agg(F.sort_array(F.collect_list("token")).alias("members")).select(F.col("members")[0].alias("token"), "members"))


def _with_members(rules: DataFrame, groups: DataFrame) -> DataFrame:
    """Every rule once for each choice of one member for each of its tokens."""
    def choose(chosen: Column, members: Column) -> Column:
        return F.flatten(F.transform(chosen, lambda some: F.transform(members, lambda m: F.array_append(some, m))))
    same = ["tokens", "verdict", "confidence", "support"]
    chosen = F.aggregate(F.collect_list("members"), F.array(F.array().cast("array<string>")), choose)
    return (rules.select(*same, F.explode("tokens").alias("token")).join(groups, "token").groupBy(*same).agg(chosen.alias("chosen"))
            .select(F.explode("chosen").alias("chosen"), *same[1:]).select(F.array_sort("chosen").alias("tokens"), *same[1:]))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, verdict, confidence, support) of association rules from ``labelled`` (tokens, verdict).

    A rule needs the support and confidence, lift over the verdict's share, and
    a higher confidence than every rule for the verdict that has one of its tokens less.
    Tokens that always occur together, like the parts of a site's fixed path, are mined
    as one, since their combinations double with each of them.
    """
    groups = materialise(inseparable_tokens(labelled, min_support), "url-tokens")
    # At most a url's tokens divided by the support, so a bounded number.
    frequent = [row["token"] for row in groups.select("token").collect()]
    tokens = F.array_intersect("tokens", F.lit(frequent) if frequent else F.array().cast("array<string>"))
    items = labelled.select(F.array_append(tokens, F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = (model.associationRules.filter(F.col("consequent")[0].startswith("verdict:") & (F.col("lift") > 1)
                                           & (F.size("antecedent") <= MAX_TOKENS)
                                           & ~F.exists("antecedent", lambda x: x.startswith("verdict:")))
             .select(F.col("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
                     "confidence", "support"))
    rules = materialise(_with_members(found, groups), "url-rules")
    fewer = (rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("left_out"))
             .withColumn("shorter", F.expr("array_remove(tokens, left_out)")))
    short = rules.select(F.col("tokens").alias("shorter"), "verdict", F.col("confidence").alias("known"))
    needless = fewer.join(short, ["shorter", "verdict"]).filter("known >= confidence").select("tokens", "verdict").distinct()
    return rules.join(needless, ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(key, host, path, rule, verdict, mined_rule, confidence) for every row of ``pages``.

    ``rules`` are pairs of verdict (``block`` or ``allow``) and rule. The longest
    curated rule that fits decides. Else the mined rule with the highest
    confidence does (then the one with more support, then ``allow``, then the
    last in order); ``mined_rule`` holds its tokens. A url that none fits is
    allowed, as is a null one. Repeated rows are judged each; an empty table
    gives no rows.
    """
    url = F.col("url").cast("string")
    curated = curated_rule(F.col("host"), F.col("path"), rules)
    urls = (pages.select(F.col(key).alias("key"), F.coalesce(host_of(url), F.lit("")).alias("host"),
                         F.coalesce(path_of(url), F.lit("")).alias("path"))
            .withColumn("curated", curated).withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    # Urls with the same tokens get the same mined verdict, so it is worked out once for all of them.
    labelled = urls.filter("curated is not null").select("tokens", F.col("curated.verdict").alias("verdict"))
    mined = mine_rules(labelled, min_support, min_confidence)
    # The inverted index: each rule stands under its first token, and a url looks up only its own tokens.
    index = mined.select(F.element_at("tokens", 1).alias("token"), F.struct(
        "confidence", "support", F.expr("verdict = 'allow'").alias("allows"), "verdict", "tokens").alias("found"))
    small = index.count() <= BROADCAST_RULES
    open_ = urls.filter("curated is null and size(tokens) > 0").select("tokens").distinct()
    looked_up = open_.withColumn("token", F.explode("tokens")).join(F.broadcast(index) if small else index, "token")
    fits = F.size(F.array_except("found.tokens", "tokens")) == 0
    best = materialise(looked_up.filter(fits).groupBy("tokens").agg(F.max("found").alias("best")), "url-verdicts")
    few = best.count() <= BROADCAST_RULES
    return (urls.join(F.broadcast(best) if few else best, "tokens", "left")
            .select(F.col("key").alias(key), "host", "path", F.col("curated.rule").alias("rule"),
                    F.coalesce("curated.verdict", "best.verdict", F.lit("allow")).alias("verdict"),
                    F.when(F.col("curated").isNull(), F.array_join("best.tokens", " ")).alias("mined_rule"),
                    F.when(F.col("curated").isNull(), F.col("best.confidence")).alias("confidence")))

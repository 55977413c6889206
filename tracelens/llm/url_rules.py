"""Verdicts on urls: by given rules first, and elsewhere by rules mined from the urls that these decide.

Urls become a few tokens each: scheme, domains, first folder and the like. FP-growth finds tokens that go
with a verdict, and an index by each rule's rarest token finds the rules that a url meets.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.storage import stored

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
DEFAULT_VERDICT = "allow"
VERDICTS = ["verdict=allow", "verdict=block"]


class Rule(NamedTuple):
    """What to do with the urls of a host and its subdomains whose path begins like this."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, in lower case, and the path; empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def decide(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none fits."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    fits = [((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)) for r in longest]
    chosen = [F.when(fit, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r, fit in zip(longest, fits)]
    return F.coalesce(*chosen, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """At most one token of each of ten kinds, which bounds the combinations that a url can add to."""
    names = F.split(host, "\\.")
    named = {
        "scheme": F.regexp_extract(url, "^([^:/?#]*)://", 1),
        "top": F.element_at(names, -1),
        "domain": F.when(F.size(names) > 1, F.array_join(F.slice(names, -2, 2), ".")),
        "site": F.when(F.size(names) > 2, F.array_join(F.slice(names, -3, 3), ".")),
        "first": F.when(F.size(names) > 3, F.element_at(names, 1)),
        "folder": F.regexp_extract(path, "^/([^/]+)/", 1),
        "ending": F.regexp_extract(path, "(\\.[A-Za-z0-9]{1,8}|/)$", 1),
        "depth": F.regexp_count(path, F.lit("/")).cast("string"),
        "query": F.regexp_extract(url, "\\?([^=&#]+)", 1),
        "part": F.when(F.contains(url, F.lit("#")), F.lit("yes")),
    }
    return F.filter(F.array(*[F.concat(F.lit(f"{kind}="), F.nullif(value, F.lit(""))) for kind, value in named.items()]), lambda t: t.isNotNull())


def mine_rules(urls: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Combinations of tokens that go with a verdict, from ``tokens`` and ``verdict`` of decided urls.

    A rule goes if it is as sure without one of its tokens. ``rarest`` is the token that the fewest urls have.
    Each url has at most ten tokens, so that there are at most 1,024 / ``min_support`` rules of a verdict, whatever the data.
    """
    items = urls.select(F.array_append("tokens", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    frequent = stored(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"))
    verdict = F.array_join(F.array_intersect("items", F.array(*map(F.lit, VERDICTS))), "")
    sets = frequent.withColumn("with", verdict).withColumn("tokens", F.array_except("items", F.array(*map(F.lit, VERDICTS))))
    plain = sets.where("with = ''").select("tokens", F.col("freq").alias("n"))
    rules = sets.where("with <> '' and size(tokens) > 0").join(plain, "tokens").where(F.col("freq") >= min_confidence * F.col("n"))
    rules = stored(rules.select("tokens", F.substring_index("with", "=", -1).alias("verdict"), (F.col("freq") / F.col("n")).alias("confidence"), F.col("freq").alias("support")))

    token = F.explode("tokens").alias("token")
    shorter = rules.select("tokens", "verdict", "confidence", token).withColumn("tokens", F.array_remove("tokens", F.col("token")))
    known = rules.select("tokens", "verdict", F.col("confidence").alias("shorter_confidence"))
    needless = shorter.select("tokens", "verdict", "confidence", "token").join(known, ["tokens", "verdict"]).where("shorter_confidence >= confidence")
    needless = needless.select(F.array_sort(F.array_append("tokens", F.col("token"))).alias("tokens"), "verdict")
    single = plain.where("size(tokens) = 1").select(F.col("tokens")[0].alias("token"), "n")
    rarest = rules.select("tokens", token).distinct().join(single, "token").groupBy("tokens").agg(F.min(F.struct("n", "token"))["token"].alias("rarest"))
    return rules.join(needless, ["tokens", "verdict"], "left_anti").join(rarest, "tokens")


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` with host, path, ``rule`` and ``verdict`` of its ``url``, and ``mined``, the tokens of a mined rule that decided.

    The longest given rule that fits decides. Elsewhere it is the surest of the mined rules whose tokens the url
    has, then the one with most support, and ``allow`` if there is none. Columns of these names are replaced.

    A null url, or one without ``://``, has an empty host and path. Repeated rows are judged and count each time.
    Without urls that a given rule decides, nothing is mined.
    """
    kept = [name for name in pages.columns if name not in ("host", "path", "rule", "verdict", "mined")]
    host, path = host_and_path(F.col("url"))
    parts = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("given", decide(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("page.url"), F.col("host"), F.col("path")))
    mined = stored(mine_rules(judged.where("given is not null").select("tokens", "given.verdict")))

    postings = mined.groupBy("rarest").agg(F.collect_list(F.struct("confidence", "support", "tokens", "verdict")).alias("rules"))
    index = postings.agg(F.map_from_entries(F.collect_list(F.struct("rarest", "rules"))).alias("index"))
    judged = judged.withColumn("index", index.scalar())
    met = F.flatten(F.transform("tokens", lambda t: F.coalesce(F.try_element_at("index", t), F.array().cast("array<struct<confidence:double,support:bigint,tokens:array<string>,verdict:string>>"))))
    met = F.filter(met, lambda r: F.size(F.array_except(r["tokens"], F.col("tokens"))) == 0)
    judged = judged.withColumn("best", F.when(F.col("given").isNull(), F.array_max(met)))
    verdict = F.coalesce("given.verdict", "best.verdict", F.lit(DEFAULT_VERDICT))
    return judged.select("page.*", "host", "path", "given.rule", verdict.alias("verdict"), F.col("best.tokens").alias("mined"))

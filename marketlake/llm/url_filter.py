"""Accept or block urls by rules, and by a language model where no rule fits.

Two character models learn from the urls that rules accept and block.  Each is
a smoothed Markov model of variable order: a character's probability given the
characters before it leans on the next shorter context as far as the longer
one is rare.  A url is judged by the difference of its log-likelihoods divided
by its length, against a threshold calibrated on labelled urls that the models
did not see.  Everything is DataFrame functions, so it all runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import new_output_dir
from marketlake.sources.tables import read_table

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
#: Characters before the predicted one.
ORDER = 3
#: How many sightings of a context weigh as much as the shorter context.
BACK_OFF = 5.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty without ``://``."""
    url = F.coalesce("url", F.lit(""))
    part = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return pages.withColumns({"host": F.translate(F.regexp_extract(url, part, 1), UPPER, LOWER),
                              "path": F.regexp_extract(url, part, 2)})


def longest_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule as text, its verdict) of the longest rule that fits; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def _grams(sites: DataFrame) -> DataFrame:
    """Each character of a site with the ORDER characters before it.

    Letters are lower-cased and rare characters share one sign, which bounds
    the number of different grams by 41 to the power of ORDER + 1.
    """
    plain = F.regexp_replace(F.lower("site"), r"[^a-z0-9./_-]", "?")
    padded = F.concat(F.lit("^" * ORDER), plain)
    return (sites.withColumn("_text", padded)
            .withColumn("_at", F.explode(F.expr(f"sequence(1, length(_text) - {ORDER})")))
            .withColumn("gram", F.expr(f"substring(_text, _at, {ORDER + 1})")).drop("_text", "_at"))


def character_ratios(grams: DataFrame) -> DataFrame:
    """For every gram: log probability under the accepted minus the blocked model.

    ``grams`` has ``gram`` and ``learn``: allow, block, or null for grams that
    only need a score.
    """
    counts = grams.groupBy("gram").agg(*(F.sum(F.when(F.col("learn") == v, 1).otherwise(0)).alias(v)
                                         for v in ("allow", "block")))
    chance = {v: F.lit(1 / 41) for v in ("allow", "block")}
    for order in range(ORDER + 1):
        event = Window.partitionBy(F.expr(f"right(gram, {order + 1})"))
        context = Window.partitionBy(F.expr(f"substring(gram, {ORDER + 1 - order}, {order})"))
        for v in chance:
            counts = counts.withColumn(f"_{v}", (F.sum(v).over(event) + BACK_OFF * chance[v])
                                       / (F.sum(v).over(context) + BACK_OFF))
        counts = counts.withColumns({f"_p_{v}": F.col(f"_{v}") for v in chance})
        chance = {v: F.col(f"_p_{v}") for v in chance}
    return counts.select("gram", (F.log(chance["allow"]) - F.log(chance["block"])).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``host, path, rule, score, verdict`` to every row of ``pages``.

    Urls under no rule are blocked if they score below the threshold.  Urls
    without host and path, and all such urls if the rules label urls of one
    kind only, are allowed.  Columns already named like the new ones are
    replaced; repeated rows stay.
    """
    spark = pages.sparkSession
    rule, verdict = longest_rule(rules)
    pages = with_host_and_path(pages.drop("host", "path", "rule", "score", "verdict"))
    pages = pages.withColumns({"rule": rule, "verdict": verdict, "_site": F.concat("host", "path")})
    sites = pages.groupBy(F.col("_site").alias("site")).agg(F.first("verdict").alias("label")).where("site != ''")
    # A fifth of the labelled urls is kept from the models to calibrate on.
    kept = F.crc32(F.encode("site", "UTF-8")) % 5 == 0
    grams = _grams(sites.withColumn("learn", F.when(~kept, F.col("label"))))
    path = new_output_dir(spark, "url-scores")
    (grams.join(character_ratios(grams), "gram").groupBy("site", "label")
     .agg(F.avg("ratio").alias("score")).write.parquet(path))
    scores = spark.read.schema("site string, label string, score double").parquet(path)
    spread = {r.label: r for r in scores.where(F.col("label").isNotNull() & kept).groupBy("label")
              .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("width")).collect()}
    threshold = float("-inf")
    if len(spread) == 2:  # between the means, nearer to the narrower kind
        good, bad = spread["allow"], spread["block"]
        share = (bad.width + 1e-9) / (good.width + bad.width + 2e-9)
        threshold = bad.mean + share * (good.mean - bad.mean)
    judged = pages.join(scores.select(F.col("site").alias("_site"), "score"), "_site", "left")
    own = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("verdict", own)).drop("_site")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "score")

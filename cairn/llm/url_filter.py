"""URL filter: allow and block rules, and a logistic model of character n-grams for what no rule covers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

#: (host and path, verdict). A rule covers its host with all subdomains, and paths that start with its own.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 14
#: The model is fitted on at most so many labelled URLs, those with the smallest hashes.
MAX_LABELLED = 8_000

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def with_rule(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add rule and rule_verdict, those of the longest rule that fits host and path, else null. For lists of up to some hundred rules."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for place, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        host, _, path = place.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        rule, verdict = F.when(fits, F.lit(place)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return urls.withColumns({"rule": rule, "rule_verdict": verdict})


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once for each row, not once for each element."""
    return F.transform(F.array(value), use)[0]


def _ngrams(text: Column, mark: str) -> Column:
    """Runs of characters between start and end marks, in time linear in the length."""
    def grams(chars: Column) -> Column:
        run, found = chars, []
        for n in range(2, max(NGRAMS) + 1):
            run = F.zip_with(run, F.slice(chars, F.lit(n), F.greatest(F.size(chars), F.lit(1))), lambda a, b: F.concat(a, b))
            if n in NGRAMS:
                found.append(F.transform(F.array_compact(run), lambda g: F.concat(F.lit(mark), g)))
        return F.concat(*found)

    return _once(F.regexp_extract_all(F.concat(F.lit("^"), text, F.lit("$")), F.lit("(?s)."), F.lit(0)), grams)


def _terms(urls: DataFrame) -> DataFrame:
    return urls.withColumn("terms", F.concat(_ngrams(F.col("host"), "h:"), _ngrams(F.col("path"), "p:")))


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit on a small table (host, path, blocked 0 or 1). Rows without a label are left out."""
    rows = labelled.where("blocked is not null").select("host", "path", F.col("blocked").cast("double").alias("blocked"))
    rows = _terms(rows.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(MAX_LABELLED))
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=BUCKETS, binary=True)
    fitted = LogisticRegression(labelCol="blocked", regParam=1e-3, maxIter=50, standardization=False).fit(hashing.transform(rows))
    return PipelineModel([hashing, fitted])


def judge_urls(urls: DataFrame, model: PipelineModel | None = None, rules: Sequence[tuple[str, str]] = RULES, url_col: str = "url") -> DataFrame:
    """Add host, path, rule, p_block and verdict (allow or block) to every row.

    A rule's verdict stands; the model judges the rest. Without a model, the URLs that the rules cover
    are its labelled table, so it carries their judgement over to similar hosts and paths; if they say only one thing or
    nothing, URLs without a rule are allowed. Null and text without `://` have an empty host and path.
    """
    keep = [c for c in urls.columns if c not in ("host", "path", "rule", "rule_verdict", "terms", "p_block", "verdict")]
    url = F.col(url_col).cast("string")
    parts = with_rule(urls.select(*(F.col(f"`{c}`") for c in keep), host_of(url).alias("host"), path_of(url).alias("path")), rules)
    if model is None:
        labelled = parts.where("rule is not null").select("host", "path", (F.col("rule_verdict") == "block").cast("int").alias("blocked")).distinct()
        if labelled.select("blocked").distinct().count() == 2:
            model = fit_url_model(labelled)
    if model is None:
        scored = parts.withColumn("p_block", F.lit(0.0))
    else:
        kept = [F.col(f"`{c}`") for c in parts.columns]
        scored = _terms(parts)
        for stage in model.stages[:-1]:
            scored = stage.transform(scored)
        scored = model.stages[-1].copy().setProbabilityCol("p_url").setRawPredictionCol("").setPredictionCol("").transform(scored)
        scored = scored.select(*kept, vector_to_array("p_url")[1].alias("p_block"))
    verdict = F.coalesce("rule_verdict", F.when(F.col("p_block") >= 0.5, "block").otherwise("allow"))
    return scored.withColumn("verdict", verdict).drop("rule_verdict")

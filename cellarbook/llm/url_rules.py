"""Allow and block rules for web addresses, by host and path.

An address is expanded into expressions, one for each end of its host and each
folder that its path begins with; a rule is found by the expression it stands
under. Expressions meet on a short prefix of their digest, then the whole digest and
the rest of the rule's path are compared. Runs on built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.line_dedup import LOWER, UPPER

# Host, then path, after the first "://".
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Hexadecimal digits of a digest that rules are looked up by.
SHORT = 8


def host_of(url: Column) -> Column:
    """Host of an address with A-Z in lower case; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of an address, without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Digests of up to ``labels`` ends of the host, each with up to ``folders`` folders of the path or none."""
    names = F.split(host, r"\.", -1)
    ends = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
        lambda n: F.array_join(F.slice(names, -n, n), "."),
    )
    # The last piece holds the rest of the path, however long that is.
    pieces = F.split(path, "/", folders + 1)
    begins = F.transform(
        F.sequence(F.lit(0), F.size(pieces) - 1),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(pieces, 1, n), "/"), F.lit("/"))),
    )
    both = F.flatten(F.transform(ends, lambda end: F.transform(begins, lambda begin: F.concat(end, begin))))
    return F.transform(both, lambda text: F.sha2(text.cast("binary"), 256))


def with_url_verdict(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url", out: str = "judged"
) -> DataFrame:
    """``pages`` plus a struct ``out``: host, path, rule, verdict.

    ``rules`` has the columns host, path and verdict. A rule fits its host and
    all subdomains where the address's path starts with the rule's. Of several
    fitting rules the longest wins, then the one with the longer host; of equal
    rules with different verdicts the last in alphabetical order (``block``
    before ``allow``). Addresses without a fitting rule get ``default`` and a
    null rule, among them null and empty ones. Rules with a null are left out.
    A column of ``pages`` already named ``out`` is replaced.
    """
    folder = F.regexp_extract("path", "(?s)^.*/", 0)
    known = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict", folder.alias("folder")
    )
    # Two numbers bound the expressions of an address, however deep it is.
    labels, folders = known.agg(
        F.max(F.size(F.split("rule_host", r"\.", -1))), F.max(F.size(F.split("folder", "/", -1)) - 1)
    ).first()
    digest = F.sha2(F.concat("rule_host", "folder").cast("binary"), 256)
    keyed = known.withColumn("rule_digest", digest).withColumn("short", F.substring("rule_digest", 1, SHORT))

    # Verdicts depend on host and path alone, so each such place is judged once.
    places = pages.select(host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")).distinct()
    expanded = places.select(
        "host", "path", F.explode(_expressions(F.col("host"), F.col("path"), labels or 1, folders or 0)).alias("digest")
    ).withColumn("short", F.substring("digest", 1, SHORT))
    fitting = expanded.join(keyed, "short").where("digest = rule_digest AND startswith(path, rule_path)")
    rule = F.concat("rule_host", "rule_path")
    longest = F.max_by(
        F.struct(rule.alias("rule"), "verdict"), F.struct(F.length(rule), F.length("rule_host"), "verdict")
    )
    judged = fitting.groupBy("host", "path").agg(longest.alias("best"))

    plain = pages.drop(out)
    source = F.struct(*[F.col(f"`{c}`") for c in plain.columns]).alias("page")
    placed = plain.select(source, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    return placed.join(judged, ["host", "path"], "left").select(
        "page.*",
        F.struct(
            "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
        ).alias(out),
    )

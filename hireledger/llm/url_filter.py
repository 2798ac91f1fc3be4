"""Host and path allowlists and blocklists, applied with Bloom filter cascades instead of joins."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.functions.values import ascii_lower
from hireledger.llm.bloom_cascade import BloomCascade, FilterTooLargeError
from hireledger.llm.columns import content_hash
from hireledger.operators.rows import with_columns_evaluated_once
from hireledger.operators.skew import skewed_join
from hireledger.storage.scratch import stage

ALLOW, BLOCK = "allow", "block"
MAX_RULE_PATH = 2_048

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if missing."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if missing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for `apply_url_rules` from a short list of (host, path, verdict) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rule_array.cast(
                "array<struct<host: string, path: string, verdict: string>>"
            )
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = ALLOW,
    bits_per_key: int = 24,
) -> DataFrame:
    """Add each page's `host` and `path`, the `rule` that decides on it, like `example.com/de/`, and its `verdict`.

    `rules` has the columns `host`, `path` and `verdict` (allow or block). A rule fits its host and all
    subdomains if the page's path starts with the rule's. The longest rule wins, and of two equally long
    the one with the longer host. A page that no rule fits has a null rule and the `default` verdict.

    Every host suffix and path prefix that could be a rule is a key of the corpus. One cascade over all those
    keys tells which are rules, and a second over the rules tells which of them block. The pages are
    scanned twice and never shuffled, so they must be the same both times. Only a list whose filter is too
    large to send to every task, by default one of over eleven million rules, is joined, with the same result.

    A null or malformed url has an empty host and path. Repeated pages are judged alike, and no pages give
    no rows. A rule without a host or a known verdict is ignored, one without a path fits every path, and
    one listed with both verdicts blocks. Other columns are kept; those named like the four are replaced.
    """
    rules = _normalise_rules(rules)
    rule_stats = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.collect_set(_capped_length("path"))
    )
    max_host_labels, path_lengths = rule_stats.first()
    if max(path_lengths, default=0) > MAX_RULE_PATH:
        raise ValueError(f"a rule's path may have at most {MAX_RULE_PATH} characters")

    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    candidate_keys = _candidate_rule_keys(
        F.col("host"), F.col("path"), max_host_labels or 1, sorted(path_lengths) or [0]
    )
    try:
        rule_filter = BloomCascade.build(
            rules, parsed.select(F.explode(candidate_keys).alias("key")), bits_per_key
        )
        block_filter = BloomCascade.build(
            rules.filter(F.col("verdict") == BLOCK), rules, bits_per_key
        )
    except FilterTooLargeError:
        return _apply_rules_with_joins(parsed, candidate_keys, rules, default)

    def pick_longer(best: Column, key: Column) -> Column:
        return F.when(F.length(best) > F.length(key), best).otherwise(key)

    rule = F.aggregate(
        F.filter(candidate_keys, rule_filter.contains),
        F.lit(None).cast("string"),
        pick_longer,
    )
    verdict = (
        F.when(F.isnull("rule"), default)
        .when(block_filter.contains(F.col("rule")), BLOCK)
        .otherwise(ALLOW)
    )
    return with_columns_evaluated_once(parsed, rule=rule).withColumn("verdict", verdict)


def _apply_rules_with_joins(
    pages: DataFrame, candidate_keys: Column, rules: DataFrame, default: str
) -> DataFrame:
    """Find the best rule once per distinct `candidate_keys` array, then join the result back to the pages."""
    join_key = content_hash(candidate_keys).alias("address")
    candidates = stage(
        pages.select(
            join_key, F.posexplode(candidate_keys).alias("place", "key")
        ).distinct()
    )
    matches = skewed_join(
        candidates, stage(rules.select("key", "verdict").distinct()), "key"
    )
    precedence = F.struct(F.length("key"), "place", F.col("verdict") == BLOCK)
    best_matches = stage(
        matches.groupBy("address").agg(
            F.max_by(F.struct("key", "verdict"), precedence).alias("best")
        )
    )

    joined = skewed_join(
        pages.select(join_key, F.struct("*").alias("row")),
        best_matches,
        "address",
        "left",
    )
    verdict = F.coalesce("best.verdict", F.lit(default))
    output_row = (
        F.col("row").withField("rule", F.col("best.key")).withField("verdict", verdict)
    )
    return joined.select(output_row.alias("row")).select("row.*")


def _capped_length(path: str) -> Column:
    return F.least(F.length(path), F.lit(MAX_RULE_PATH + 1))


def _normalise_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    absolute_path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    normalised = valid_rules.select(
        ascii_lower("host").alias("host"), absolute_path.alias("path"), "verdict"
    )
    return normalised.withColumn("key", F.concat("host", "path"))


def _candidate_rule_keys(
    host: Column, path: Column, max_host_labels: int, path_lengths: list[int]
) -> Column:
    """Return all rule keys that could match, given `max_host_labels` and `path_lengths`, shortest host first."""
    suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index(host, ".", -count)
                for count in range(1, max_host_labels + 1)
            )
        )
    )
    lengths = F.filter(F.lit(path_lengths), lambda length: length <= F.length(path))

    def append_path_prefixes(suffix: Column) -> Column:
        return F.transform(
            lengths, lambda length: F.concat(suffix, F.left(path, length))
        )

    return F.flatten(F.transform(suffixes, append_path_prefixes))

"""URL filtering with a sort-merge range join, using only DataFrame operations.

With its labels reversed (``net.example.www.``), a host is a prefix of all its subdomains, and keys
that share a prefix form one interval in sorted order. Rules and URLs are sorted together and
scanned with a sweep line: a rule is pushed at the start of its interval and popped at the end, so
at each URL the stack holds exactly the matching rules. The first pass matches hosts, and the second
matches paths within each matched host. Neither side is broadcast, so rule lists can be very large.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.corpus import checkpoint, get_shuffle_partitions
from clickledger.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

# Sentinel bytes that never occur in UTF-8, marking the end of a URL key and of an interval.
_KEY_END, _INTERVAL_END = b"\xfe", b"\xff"

_SAMPLES_PER_PARTITION = 40
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWERCASE = "abcdefghijklmnopqrstuvwxyz"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_LOWERCASE.upper(), _ASCII_LOWERCASE)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def _host_key(host: Column) -> Column:
    labels = F.reverse(F.split(host, r"\."))
    return F.concat(F.array_join(labels, "."), F.lit(".")).cast("binary")


def _path_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit(b"#"), path.cast("binary"))


def _sample_range_bounds(df: DataFrame) -> list[bytes]:
    """Sample ``place`` for even range partition bounds. The bounds only affect load balance."""
    sample_size = _SAMPLES_PER_PARTITION * get_shuffle_partitions(df)
    sample = df.select("place").sample(
        min(1.0, sample_size / max(df.count(), 1)), seed=0
    )
    return sorted(sample.toArrow()["place"].to_pylist())[
        _SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION
    ]


def _range_partition_id(sort_key: Column, bounds: list[bytes]) -> Column:
    """Count the bounds less than or equal to ``sort_key``, using binary search."""
    bounds_col = F.expr(
        "array({})".format(",".join(f"X'{bound.hex()}'" for bound in [b"", *bounds]))
    )
    steps = F.lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(low: Column, step: Column) -> Column:
        return F.when(F.get(bounds_col, low + step) <= sort_key, low + step).otherwise(
            low
        )

    return F.aggregate(steps, F.lit(0), advance)


def _match_prefixes(df: DataFrame, key: Column, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` array of the ``entry`` values whose ``prefix`` matches each row's key.

    Rows are range partitioned, with keys salted by ``row`` number to avoid skew. Each prefix is
    pushed and popped in every partition its interval overlaps, so partitions are scanned
    independently. Stacks list the shortest prefix first.
    """
    salt = F.xxhash64("row").cast("string").cast("binary")
    salted_df = df.withColumn("place", F.concat(key, F.lit(_KEY_END), salt))
    bounds = _sample_range_bounds(salted_df)

    start = F.col("prefix")
    end = F.concat("prefix", F.lit(_INTERVAL_END))
    partition_ids = F.sequence(
        _range_partition_id(start, bounds), _range_partition_id(end, bounds)
    )
    endpoints = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias(
        "place", "step"
    )
    events = prefixes.withColumn("range", F.explode(partition_ids)).select(
        "range", "entry", endpoints
    )

    window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.coalesce(F.sum("step").over(window).cast("int"), F.lit(0))
    max_depth = events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1

    def get_stack_entry(level: int) -> Column:
        is_push = (F.col("step") == 1) & (F.col("depth") == level)
        return F.last(F.when(is_push, F.col("entry")), ignorenulls=True).over(window)

    stack = F.slice(
        F.array(*map(get_stack_entry, range(1, max_depth + 1))), 1, F.col("depth")
    )
    return (
        salted_df.withColumn("range", _range_partition_id(F.col("place"), bounds))
        .unionByName(events, allowMissingColumns=True)
        .withColumn("depth", depth)
        .withColumn("stack", stack)
        .filter(F.col("step").isNull())
        .select(*df.columns, "stack")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules and return their ``host_key``, ``prefix`` and ``entry``.

    ``entry`` is a struct that sorts by precedence, so its maximum is the rule to apply.
    """
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    deduped = valid_rules.groupBy(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).agg(F.max("verdict").alias("verdict"))
    rule_name = F.concat("host", "path")
    host_key = _host_key(F.col("host"))
    entry = F.struct(
        F.length(rule_name), F.length("host"), rule_name.alias("rule"), "verdict"
    )
    prefix = _path_key(host_key, F.col("path"))
    return deduped.select(
        host_key.alias("host_key"), prefix.alias("prefix"), entry.alias("entry")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest host plus path
    takes precedence, then the longer host, then block. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. Every row
    gets a verdict, including duplicates and rows with a null id. A null rule path is treated as
    empty, and rules without a host or a valid verdict are ignored. Either table may be empty.
    """
    rules = checkpoint(_normalize_rules(rules))
    url = F.col("url")
    # Checkpoint so that the row ids stay stable across task retries.
    urls = checkpoint(
        pages.select("page_id", url, F.monotonically_increasing_id().alias("row"))
    )

    hosts = rules.select(
        F.col("host_key").alias("prefix"), F.col("host_key").alias("entry")
    )
    host_matches = _match_prefixes(urls, _host_key(url_host(url)), hosts.distinct())
    url_hosts = checkpoint(
        host_matches.select(*urls.columns, F.explode_outer("stack").alias("host_key"))
    )

    matched_df = url_hosts.filter(F.col("host_key").isNotNull())
    path_matches = _match_prefixes(
        matched_df, _path_key(F.col("host_key"), url_path(url)), rules
    )
    best_matches = path_matches.groupBy(*urls.columns).agg(
        F.max(F.array_max("stack")).alias("winner")
    )
    unmatched_df = url_hosts.filter(F.col("host_key").isNull())
    return best_matches.unionByName(unmatched_df, allowMissingColumns=True).select(
        "page_id",
        url,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the pages whose URL ``classify_urls`` allows, with all their columns."""
    verdicts = classify_urls(pages, rules, default)
    blocked_urls = checkpoint(
        verdicts.filter(F.col("verdict") == BLOCK).select("url").distinct()
    )
    keyed_pages = pages.select("url", F.struct("*").alias("row"))
    return join_lookup(
        keyed_pages, blocked_urls, ["url"], "anti", nulls_match=True
    ).select("row.*")

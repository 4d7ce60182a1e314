"""Filter URLs using a table of allow and block rules that may be too large to broadcast.

Reversing a host's labels makes each parent domain a prefix of it, so a rule's domain covers a
contiguous range of sorted hosts. One prefix join finds the matching domains for each URL, and
a second finds the matching path prefixes within each of those domains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.llm.columns import digest, lower_ascii, named, nest, text_or_empty, unnest
from inktrail.llm.prefix_join import join_prefixes
from inktrail.llm.staging import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches the userinfo before a hostname, and the trailing dots and port after it.
_HOST_STRIP_PATTERN = r"(?s)\A.*@|(?<!\.)\.*+(?::\d*+)?\z"
# Matches a percent sign that does not encode an unreserved character (letter, digit or "-._~").
_PRESERVED_PERCENT_PATTERN = r"(?i)%(?![46][1-9a-f]|[57][0-9a]|3[0-9]|2[de]|5f|7e)"


def _host_key(host: Column) -> Column:
    """Reverse a host's labels, so `www.example.org` becomes `org.example.www.`.

    The trailing dot prevents `example.org` from matching `examples.org`.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _canonical_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's `domain` key, `path` and a `value` that sorts by precedence."""
    normalized = rules.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict",
        *named(host=lower_ascii(text_or_empty("host")), path=text_or_empty("path"))
    )
    rule_name = F.concat("host", "path")
    precedence = named(
        length=F.length(rule_name), host_length=F.length("host"), rule=rule_name
    )
    return normalized.where(F.col("host").rlike(r"\A[^/?#]+\z")).select(
        "path",
        *named(domain=_host_key(F.col("host")), value=F.struct(*precedence, "verdict"))
    )


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the `host`, `path`, best matching `rule` and `verdict` for each `(page_id, url)`.

    The host runs from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased. The
    path follows it up to `?` or `#`. A rule `(host, path, verdict)` matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule wins; ties go to the
    longer host, then to `block`. If no rule matches, `rule` is null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. Rows are deduplicated by id, host
    and path, including rows with null ids. A null rule path is treated as empty, and rules without
    a host or a valid verdict never match. Other columns are ignored, and either table may be empty.
    """
    valid_rules = _canonical_rules(rules)
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    item = F.struct("page_id", *named(host=lower_ascii(host), path=path))
    domain_matches = join_prefixes(
        pages.select(item.alias("item")).withColumn(
            "key", _host_key(F.col("item.host"))
        ),
        valid_rules.select(
            *named(key=F.col("domain"), value=F.col("domain"))
        ).distinct(),
    )
    # Hosts never contain "#", so it is a safe delimiter between domain and path in the join key.
    per_domain = domain_matches.select(
        "item", F.explode_outer("matches").alias("domain")
    )
    path_matches = join_prefixes(
        per_domain.withColumn(
            "key", F.expr("coalesce(domain || '#' || item.path, '')")
        ),
        valid_rules.groupBy(F.expr("domain || '#' || path AS key")).agg(
            F.max("value").alias("value")
        ),
    )
    best_matches = path_matches.groupBy("item").agg(
        F.max(F.array_max("matches")).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default))
    return best_matches.select("item.*", "best.rule", verdict.alias("verdict"))


def _decode_unreserved(url: Column) -> Column:
    """Percent-decode only unreserved characters, which cannot change URL component boundaries."""
    escaped = F.regexp_replace(url, _PRESERVED_PERCENT_PATTERN, "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    relative = F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2))
    segments = F.aggregate(
        F.split(relative, "/"), F.array().cast("array<string>"), apply_segment
    )
    resolved = F.when(path.contains("/."), F.array_join(segments, "/")).otherwise(
        relative
    )
    return F.concat(F.lit("/"), resolved)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to `://host/path` so that equivalent URLs match the same rules.

    The scheme, userinfo, port, query, fragment and the host's trailing dots are removed. Following
    RFC 3986, unreserved characters are decoded, `.` and `..` are resolved and an empty path becomes
    `/`. A URL that is null or lacks `://` becomes an empty string.
    """
    decoded = _decode_unreserved(url)
    authority, path = (
        F.regexp_extract(decoded, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = lower_ascii(F.regexp_replace(authority, _HOST_STRIP_PATTERN, ""))
    normalized_url = F.concat(F.lit("://"), host, _remove_dot_segments(path))
    return F.when(url.contains("://"), normalized_url).otherwise("")


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows whose canonical `url` is allowed, with all columns unchanged.

    Each distinct canonical URL is evaluated once, so duplicates are kept or dropped together.
    A URL that is null or lacks `://` gets the `default` verdict. Either table may be empty.
    """
    normalized_url = canonical_url(text_or_empty("url"))
    urls = pages.select(normalized_url.alias("url")).distinct()
    verdicts = evaluate_url_rules(
        urls.withColumn("page_id", digest(F.col("url"))), rules, default
    )
    blocked = verdicts.where(F.col("verdict") == BLOCK).select(
        F.col("page_id").alias("address")
    )
    # With plain scans on both sides, AQE can split join partitions skewed by a very common URL.
    keyed_pages = nest(pages, address=digest(normalized_url))
    return unnest(
        keyed_pages.join(stage(blocked, "blocked-addresses"), "address", "anti")
    )

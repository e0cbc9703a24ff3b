"""URL parsing and canonicalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabinreel.llm.columns import bind_once

# Captures the authority, path and query string (without the "?") after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_UNRESERVED_ESCAPE_PATTERN = r"(?i)\A(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_ESCAPE_PATTERN = r"(?i)\A[0-9a-f]{2}"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)\A(utm_[^=]*|ref|gclid|fbclid|msclkid)(=|\z)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased authority after the first "://", or "" if there is none."""
    return F.translate(_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_path(url: Column) -> Column:
    """Return the path up to `?` or `#`, or "" if the URL is null or has no "://"."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the normalized host, path and query string, or null if there is no host.

    Removes the scheme, credentials, default port, leading "www.", empty and dot segments, tracking
    parameters and fragment. Decodes unreserved characters and sorts the query parameters.
    """
    host_port = F.substring_index(extract_host(url), "@", -1)
    host = F.regexp_replace(host_port, r"\Awww\.|\.?(:80|:443|:)?\z", "")
    segments = F.array_remove(
        F.array_remove(
            F.split(_normalize_percent_encoding(extract_path(url)), "/"), ""
        ),
        ".",
    )
    parameters = F.array_remove(
        F.split(_normalize_percent_encoding(_part(url, 3)), "&"), ""
    )
    query = F.sort_array(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN)
        )
    )
    return F.concat(
        F.nullif(host, F.lit("")),
        F.lit("/"),
        F.array_join(bind_once(segments, _resolve_parent_segments), "/"),
        F.regexp_replace(F.array_join(query, "&"), r"(?s)\A(?=.)", "?"),
    )


def _part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode unreserved characters (letters, digits and `-._~`) and uppercase other escapes."""

    def normalize_escape(part: Column, index: Column) -> Column:
        code = F.left(part, F.lit(2))
        rest = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(code).cast("string"), rest),
            )
            .when(
                part.rlike(_ESCAPE_PATTERN), F.concat(F.lit("%"), F.upper(code), rest)
            )
            .otherwise(F.concat(F.lit("%"), part))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalize_escape), "")


def _resolve_parent_segments(segments: Column) -> Column:
    """Resolve each ".." by removing the preceding path segment."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)

"""URL canonicalization using the normalization rules of RFC 3986, section 6."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, host, port, path and query. Userinfo and fragment are matched but not captured.
_URL_PATTERN = (
    r"^([A-Za-z][\w+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)(?::0*(\d*))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)
# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z_]+|gclid|fbclid|msclkid)(=|$)"
# Percent-encoded unreserved characters (letters, digits and -._~), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$"


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of ``url``, or null if it is not an absolute URL.

    Lowercases the scheme and host, decodes unreserved characters, and removes default ports,
    userinfo, the fragment, dot segments and tracking parameters. The remaining parameters are
    sorted by name; those with the same name keep their order.
    """
    trimmed = F.btrim(url, F.lit("<> \t"))
    scheme, host, port, path, query = (
        F.regexp_extract(trimmed, _URL_PATTERN, n) for n in range(1, 6)
    )
    scheme = F.lower(scheme)
    is_default_port = F.concat(scheme, F.lit(":"), port).rlike(
        "^http:80$|^https:443$|:$"
    )
    canonical = F.concat(
        scheme,
        F.lit("://"),
        F.rtrim(F.lower(host), F.lit(".")),
        F.when(is_default_port, "").otherwise(F.concat(F.lit(":"), port)),
        _remove_dot_segments(_normalize_percent_encoding(path)),
        _normalize_query(_normalize_percent_encoding(query)),
    )
    return F.when(trimmed.rlike(_URL_PATTERN), canonical)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column, index: Column) -> Column:
        code = F.upper(part.substr(1, 2))
        rest = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(
                code.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(code).cast("string"), rest),
            )
            .when(code.rlike("^[0-9A-F]{2}$"), F.concat(F.lit("%"), code, rest))
            .otherwise(F.concat(F.lit("%"), part))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"/\.\.?$", "$0/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def _normalize_query(query: Column) -> Column:
    def add_sort_key(param: Column, index: Column) -> Column:
        return F.struct(F.substring_index(param, "=", 1), index, param.alias("text"))

    params = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    sorted_query = F.array_join(
        F.sort_array(F.transform(params, add_sort_key))["text"], "&"
    )
    return F.regexp_replace(sorted_query, "^(?=.)", "?")

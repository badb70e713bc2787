"""Finding secrets, and the other parts of the credentials they belong to, with built-in functions.

A credential has up to three roles: an identifier, a secret and an endpoint. Strong patterns are
reported wherever they match. Weak ones, such as a user name, a short password or an address, are
everywhere in harmless text. They are reported only near a part that complements them: a secret
needs an identifier or an endpoint, and those need a secret. Near means within `reach` characters
and within one scope, which ends at a blank line or a `[section]` heading.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askledger.llm.spans import Pattern, matches_any, find_spans
from askledger.llm.staging import stage, text_digest, text_or_empty
from askledger.operators.joins import lookup
from askledger.sources.files import scratch_folder

MAX_PARTNER_DISTANCE = 256

_ASSIGNMENT = r"""["']? *+[:=] *+["']?"""
_SECRET_ASSIGNMENT = (
    rf"(?i)(?=[psta])(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}"
)
_MIN_STRONG_VALUE_LENGTH = 12
_TOKEN = "[A-Za-z0-9+/_-]"

_SECRETS = (
    Pattern("assign", rf"{_SECRET_ASSIGNMENT}[A-Za-z0-9+/_.=-]++"),
    Pattern("hex", r"[0-9a-f]{16,}+"),
    Pattern("opaque", rf"(?<!{_TOKEN}){_TOKEN}{{32,}}+={{0,2}}"),
)
_ACCESS_KEY = Pattern("access", r"AKIA[A-Z0-9]{14,}+", "AKIA")
_ACCOUNT = Pattern(
    "account",
    rf"(?<![A-Za-z])(?i:user(?:_?name)?|login|(?:client|account|app|key)[_-]?id){_ASSIGNMENT}[\w.@+-]++"
    r"|ASIA[A-Z0-9]{16}|(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++",
)
_ENDPOINT = Pattern(
    "endpoint",
    r"""(?i)(?<![a-z])(?:(?:jdbc:)?[a-z][a-z0-9+]{1,15}+://[^\s"'<>,;?]++"""
    rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT}[\w.-]++(?!://)(?::[0-9]++)?)"
    r"|(?<![\w.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}(?::[0-9]++)?(?![0-9])",
)
_SCOPE_END = Pattern(
    "scope_end", r"\n[ \t\r]*+(?:\n\s*+|\[[^\]\n]{1,80}+\](?=[ \t\r]*+\n))"
)

STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, "short_assign", "opaque", "account", "endpoint")


def find_secrets(docs: DataFrame, reach: int = MAX_PARTNER_DISTANCE) -> DataFrame:
    """`doc_id` and `spans` for every row, repeated or not.

    Each span has a `start`, `end`, `kind` and `role`, and `partner_start`: where the nearest
    complementary part begins, the first of equals, or null if there is none. The kinds are:

    - `assign`: a password, token or key and its value of 12 or more characters; `short_assign`
      (weak) has a shorter value;
    - `access`: a cloud access key id; `account` (weak): an e-mail address, or a user name or client
      id and its value;
    - `hex`: 16 or more hexadecimal digits; `opaque` (weak): 32 or more characters of a token that
      mixes both cases and digits;
    - `endpoint` (weak): a URL, an IP address, or a host setting and its value.

    A null or empty text has no spans. Ids may be null, and other columns are ignored. Each
    distinct text with a possible secret is worked on once, however many copies it has.
    """
    suspect = matches_any([*_SECRETS, _ACCESS_KEY], text_or_empty())
    texts = docs.filter(suspect).select(text_digest(), text_or_empty().alias("text"))
    with scratch_folder(docs.sparkSession) as scratch:
        parts = stage(_find_credential_parts(texts.dropDuplicates(["digest"])), scratch)
        linked = parts.join(
            _find_nearest_partners(parts, reach), ["digest", "kind", "start"], "left"
        )
        reported = linked.filter(
            F.col("kind").isin(*STRONG_KINDS) | F.isnotnull("partner_start")
        )
        spans = F.collect_list(
            F.struct("start", "end", "kind", "role", "partner_start")
        )
        per_text = stage(
            reported.groupBy("digest").agg(F.sort_array(spans).alias("spans"))
        )
    rows = lookup(docs.select("doc_id", text_digest()), per_text, ["digest"])
    return rows.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _find_credential_parts(texts: DataFrame) -> DataFrame:
    """Every candidate with its `role` and the number of its `scope`."""
    kind, value = F.col("kind"), F.col("value")
    found = find_spans(texts, [*_SECRETS, _ACCESS_KEY, _ACCOUNT, _ENDPOINT, _SCOPE_END])
    scope = F.count_if(kind == "scope_end").over(
        Window.partitionBy("digest").orderBy("start")
    )
    assigned = F.length(F.regexp_replace(value, f"^{_SECRET_ASSIGNMENT}", ""))
    is_short = (kind == "assign") & (assigned < _MIN_STRONG_VALUE_LENGTH)
    is_mixed = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    role = (
        F.when(kind.isin("assign", "hex") | ((kind == "opaque") & is_mixed), "secret")
        .when(kind.isin("access", "account"), "identifier")
        .when(kind == "endpoint", "endpoint")
    )
    return found.select(
        "digest",
        scope.alias("scope"),
        F.when(is_short, "short_assign").otherwise(kind).alias("kind"),
        role.alias("role"),
        "start",
        "end",
    ).dropna(subset="role")


def _find_nearest_partners(parts: DataFrame, reach: int) -> DataFrame:
    """An interval join by cells of `reach` characters, each of which holds only a few parts."""

    def in_cells(name: str, margin: int) -> DataFrame:
        first, last = (
            F.floor(place / max(reach, 1))
            for place in (F.col("start") - margin, F.col("end") + margin)
        )
        part = F.struct("kind", "role", "start", "end").alias(name)
        return parts.select(
            "digest", "scope", F.explode(F.sequence(first, last)).alias("cell"), part
        )

    def is_secret(part: Column) -> Column:
        return part["role"] == "secret"

    own, other = F.col("own"), F.col("other")
    gap = F.greatest(other["start"] - own["end"], own["start"] - other["end"])
    met = in_cells("own", reach).join(in_cells("other", 0), ["digest", "scope", "cell"])
    # Overlapping parts are two readings of the same characters, and no evidence for each other.
    linked = met.filter((is_secret(own) != is_secret(other)) & gap.between(0, reach))
    nearest = F.min_by(other["start"], F.struct(gap, other["start"])).alias(
        "partner_start"
    )
    return linked.groupBy("digest", "own.kind", "own.start").agg(nearest)

"""Generate candidate PII spans and extract their format and context features.

Generators are tuned for recall, and their spans may overlap. Every pattern is possessive or bounded and matches only
from the start of a character run, so it takes linear time and constant stack depth on any input.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    inline_outer,
    lead,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from ledgermatch.llm.corpus import document_join_key

CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose matches are classified as ``kind`` if the model accepts them.

    A match that satisfies ``certain_if``, a SQL predicate on ``value`` and ``digits``, is a *base* span and bypasses
    the model.
    """

    pattern: str
    kind: str
    certain_if: str = "false"


_LUHN = """aggregate(sequence(1, length(digits)), 0, (total, place) -> total + int(IF(place % 2 = 1,
    substr(digits, -place, 1), translate(substr(digits, -place, 1), '0123456789', '0246813579')))) % 10 = 0"""

BASE_KINDS = ("email", "ip", "card", "phone")
GENERATORS = {
    "email": CandidateGenerator(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "mailbox",
        "true",
    ),
    "ip": CandidateGenerator(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "device",
        "forall(split(value, '[.]'), part -> double(part) <= 255)",
    ),
    "card": CandidateGenerator(
        r"[0-9](?:[ -]?[0-9])++",
        "number",
        f"IF(length(digits) BETWEEN 16 AND 19, {_LUHN}, false)",
    ),
    "phone": CandidateGenerator(
        r"\+[0-9][ ().0-9-]+[0-9]", "telephone", "length(digits) BETWEEN 8 AND 15"
    ),
    "spelled_email": CandidateGenerator(
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@| @ | ?[\[(]at[\])] ?)[\p{L}0-9-]++"
        r"(?:(?:\.| dot | ?[\[(]dot[\])] ?)[\p{L}0-9-]++)++",
        "mailbox",
    ),
    "national_id": CandidateGenerator(
        r"[0-9A-Z](?<!\w\w)(?:[0-9]{2}-[0-9]{2}-[0-9]{4}|[A-Z]?[0-9]{6,8}[A-Z]?)(?!\w)",
        "identity",
    ),
    "local_phone": CandidateGenerator(
        r"[(0-9](?<![\w+].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?!\w)", "telephone"
    ),
    "iban": CandidateGenerator(
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        "account",
    ),
    "colon_address": CandidateGenerator(
        r"(?<![\w:])(?:[0-9a-fA-F]{1,4}+::?){2,7}[0-9a-fA-F]{1,4}+(?!\w)", "device"
    ),
    "random_string": CandidateGenerator(
        r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])(?=[0-9_+-]*+[A-Za-z])[\w+-]{8,}+", "secret"
    ),
}
# Every generator requires one of these characters, so texts without any are skipped after a single scan.
_PREFILTER_PATTERN = r"[0-9@(\[]"

# Keywords that indicate the kind of the value that follows, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "telephone": [
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    ],
    "account": [
        "card",
        "visa",
        "account",
        "iban",
        "karte",
        "konto",
        "carte",
        "compte",
        "tarjeta",
        "cuenta",
    ],
    "identity": [
        "ssn",
        "social security",
        "passport",
        "ausweis",
        "passeport",
        "pasaporte",
        "dni",
    ],
    "secret": [
        "token",
        "password",
        "secret",
        "api_key",
        "key",
        "bearer",
        "passwort",
        "mot de passe",
        "contraseña",
    ],
    "harmless": [
        "order",
        "invoice",
        "isbn",
        "version",
        "build",
        "commit",
        "checksum",
        "sku",
        "ref",
        "total",
        "page",
    ],
}

_CHARACTER_CLASSES = (
    "0-9",
    "a-z",
    "A-Z",
    "g-zG-Z",
    " ",
    ".",
    "\\-",
    ":",
    "/",
    "(",
    "_",
)
_FORMAT_PATTERNS = (
    r"^0",
    r"^(19|20)[0-9]{2}[-/. ]|[-/. ](19|20)[0-9]{2}$",
    r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"^[0-9]{4}([ -][0-9]{4}){3}$",
    r"^(AKIA|ghp_|sk[-_]|xox)",
)
_KEYWORD_PATTERNS = [
    rf"(?iu)(?<!\p{{L}})({'|'.join(keywords)})( (number|no|is|me at))?\W*\z"
    for keywords in CONTEXT_KEYWORDS.values()
]
_LEFT_CONTEXT_PATTERNS = (r"[=:] ?[\"']?\z", r"[\p{L}0-9_+@-]\z", r"[0-9)][ .:,]\z")
_RIGHT_CONTEXT_PATTERNS = (
    r"^[\"']",
    r"^[\p{L}0-9_@-]",
    r"^[ .:,)][0-9]",
    r"^ ?(%|€|USD|EUR|km|kg|bytes)",
)


def generate_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per generator match: ``document``, ``start``, ``end``, ``kind``, ``is_base`` and ``features``.

    Offsets are zero-based code point indices, and the end is exclusive. They are cumulative sums of the lengths of the
    matches and the text between them. Only the length and context characters of that intervening text are shuffled.
    """
    patterns = {name: lit(generator.pattern) for name, generator in GENERATORS.items()}
    match_cols = [
        regexp_extract_all("text", pattern, 0).alias(name)
        for name, pattern in patterns.items()
    ]
    matched_df = docs.filter(col("text").rlike(_PREFILTER_PATTERN)).select(
        document_join_key(), "text", *match_cols
    )
    match_structs = []
    for name, pattern in patterns.items():
        segments = arrays_zip(
            split("text", pattern).alias("gap"), col(name).alias("value")
        )
        match_structs.append(
            struct(
                lit(name).alias("generator"),
                when(size(name) > 0, segments).alias("parts"),
            )
        )
    doc_matches = matched_df.select(
        "document",
        F.filter(array(*match_structs), lambda entry: entry.parts.isNotNull()).alias(
            "found"
        ),
    )
    segments = doc_matches.select("document", inline_outer("found")).select(
        "document", "generator", posexplode("parts").alias("number", "part")
    )
    with_context = segments.selectExpr(
        "document",
        "generator",
        "number",
        "part.value",
        "length(part.gap) + length(part.value) AS advance",
        f"right(part.gap, {CONTEXT_CHARS}) AS before",
        f"left(part.gap, {CONTEXT_CHARS}) AS opening",
    ).distinct()
    match_window = Window.partitionBy("document", "generator").orderBy("number")
    with_offsets = with_context.repartition("document").select(
        "*",
        F.sum("advance").over(match_window).alias("end"),
        lead("opening").over(match_window).alias("after"),
        regexp_replace("value", "[^0-9]", "").alias("digits"),
    )
    is_base_cases = " ".join(
        f"WHEN '{name}' THEN {generator.certain_if}"
        for name, generator in GENERATORS.items()
    )
    kind_cases = " ".join(
        f"WHEN '{name}' THEN '{generator.kind}'"
        for name, generator in GENERATORS.items()
    )
    spans = with_offsets.filter("value IS NOT NULL").withColumn(
        "is_base", expr(f"CASE generator {is_base_cases} END")
    )
    return spans.select(
        "document",
        expr("end - length(value) AS start"),
        "end",
        expr(f"IF(is_base, generator, CASE generator {kind_cases} END) AS kind"),
        "is_base",
        _features().alias("features"),
    )


def _features() -> Column:
    value = col("value")
    left_context = col("before")
    right_context = col("after")
    features = [
        *(col("generator") == name for name in GENERATORS),
        length(value),
        *(
            regexp_count(value, lit(f"[{char_class}]"))
            for char_class in _CHARACTER_CLASSES
        ),
        *map(value.rlike, _FORMAT_PATTERNS),
        *map(left_context.rlike, _KEYWORD_PATTERNS),
        *map(left_context.rlike, _LEFT_CONTEXT_PATTERNS),
        *map(right_context.rlike, _RIGHT_CONTEXT_PATTERNS),
    ]
    return array(*(feature.cast("double") for feature in features))

"""Generate annotated training sentences for use when no hand-labelled text is available. All values are synthetic."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    pmod,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from ledgermatch.llm.pii_candidates import CONTEXT_KEYWORDS

# Each placeholder in a template is replaced with a random character from its character set.
_PLACEHOLDER_CHARSETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "^": "ABCDEFGHJKLMNPRSTUVWXYZ",
    "~": "abcdefghijklmnoprstuvwyz",
    "*": "0123456789abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "&": "0123456789ABCDEF",
}
_PHONE_TEMPLATES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #######",
    "0# ## ## ## ##",
    "0### ### ####",
]
_EMAIL_TEMPLATES = [
    "~~~~~ [at] ~~~~ [dot] com",
    "~~~.~~~~(at)~~~~~.org",
    "~~~~## @ ~~~~~~.net",
    "~~é~~.##@~~~~#.~~~~~.com",
]
_NUMBER_TEMPLATES = [
    "#" * n_digits for n_digits in (7, 8, 9, 10, 11, 12, 13, 15, 16, 16, 18, 19, 24)
]
_CODE_TEMPLATES = ["^########", "^^#######", "########^"]
_RANDOM_STRING_TEMPLATES = [
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "&" * 40,
    "*" * 20,
    "*" * 32,
    "~~~~~~##",
    "^~~~~#~~#*",
]

# Each case is (value templates, keywords that may precede the value or "" for none, whether the value is PII).
_CASES = [
    (_PHONE_TEMPLATES, ["", "", "", *CONTEXT_KEYWORDS["telephone"]], True),
    (
        ["#" * 10, "0" + "#" * 10, "###-####", "### ### ###"],
        CONTEXT_KEYWORDS["telephone"],
        True,
    ),
    (_EMAIL_TEMPLATES, ["", "contact", "mail"], True),
    (
        ["#" * 10, "#" * 15, "#" * 16, "#### #### #### ####", "#### ###### #####"],
        CONTEXT_KEYWORDS["account"],
        True,
    ),
    (
        ["^^## #### #### #### #### ##", "^^" + "#" * 20, "^^## ^^^^ #### #### #### ##"],
        ["", "", "iban", "konto"],
        True,
    ),
    (["###-##-####"], ["", "ssn", "social security"], True),
    (_CODE_TEMPLATES, CONTEXT_KEYWORDS["identity"], True),
    (
        [
            "2%%%:%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%",
            "2%%%:%%%::%%%%:%%",
            "%%:%%:%%:%%:%%:%%",
        ],
        ["", "from", "host"],
        True,
    ),
    (_RANDOM_STRING_TEMPLATES, CONTEXT_KEYWORDS["secret"], True),
    (_RANDOM_STRING_TEMPLATES, CONTEXT_KEYWORDS["secret"], True),
    (["AKIA" + "^^#^" * 4, "ghp_" + "*" * 36, "sk-" + "*" * 32], ["", "key"], True),
    (_RANDOM_STRING_TEMPLATES, [""], False),
    (_NUMBER_TEMPLATES, [""], False),
    (
        [
            *_NUMBER_TEMPLATES,
            *_CODE_TEMPLATES,
            *_RANDOM_STRING_TEMPLATES,
            "978-#-####-####-#",
            "###-#######-#######",
        ],
        CONTEXT_KEYWORDS["harmless"],
        False,
    ),
    (
        [
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "19##-20##",
            "1#:3#:0#",
            "20##-0#-1# 1#:3#:0#",
        ],
        ["", "on"],
        False,
    ),
    (
        [
            "##",
            "###",
            "####",
            "##.##",
            "## ###",
            "# ### ###",
            "###-###",
            "## ## ##",
            "+#.##",
        ],
        ["", "page", "key"],
        False,
    ),
    (
        [
            "#.#.#.####",
            "3##.###.#.9##",
            "#.##.###",
            "#" * 16 + " " + "#" * 16,
            "~~~~~-##",
            *_CODE_TEMPLATES,
        ],
        ["", "build"],
        False,
    ),
]
_VALUE_DELIMITERS = [
    (" ", ""),
    (": ", ""),
    (" number ", ""),
    (" is ", ""),
    ("=", ""),
    (' = "', '"'),
    (": '", "'"),
]
_SENTENCE_PREFIXES = [
    "",
    "Please note the ",
    "as we said, ",
    "Hier steht ",
    "et voici le ",
    "Done.\n",
    "one | ",
    "NOW!! ",
    "in 12 ",
]
_SENTENCE_SUFFIXES = [
    "",
    ".",
    ", and so on",
    " und mehr",
    "\nNext line",
    " | two",
    "!! YES",
    " 34 times",
]


def generate_synthetic_examples(spark: SparkSession, n_examples: int) -> DataFrame:
    """Deterministically generate documents with one value each, annotated in ``spans`` if the value is PII."""
    cases = [
        dict(formats=templates, cues=keywords, private=is_pii)
        for templates, keywords, is_pii in _CASES
    ]

    def sample_element(choices: Column, *salt: Column) -> Column:
        return choices[pmod(xxhash64("id", *salt), size(choices)).cast("int")]

    def sample_literal(choices: list, element_type: str = "string") -> Column:
        return sample_element(
            from_json(lit(json.dumps(choices)), f"array<{element_type}>"),
            lit(str(choices[-1])),
        )

    charsets = from_json(
        lit(
            json.dumps(
                {
                    placeholder: list(chars)
                    for placeholder, chars in _PLACEHOLDER_CHARSETS.items()
                }
            )
        ),
        "map<string, array<string>>",
    )
    sampled_df = spark.range(n_examples).select(
        "id",
        sample_literal(
            cases,
            "struct<formats: array<string>, cues: array<string>, private: boolean>",
        ).alias("kind"),
        sample_literal(_VALUE_DELIMITERS, "array<string>").alias("link"),
    )
    template_chars = split(sample_element(col("kind.formats"), lit("format")), "")
    value = array_join(
        transform(
            template_chars,
            lambda char, index: coalesce(sample_element(charsets[char], index), char),
        ),
        "",
    )
    keyword = sample_element(col("kind.cues"), lit("cue"))
    sentence_parts = sampled_df.select(
        col("id").alias("doc_id"),
        "kind.private",
        concat_ws(
            "",
            sample_literal(_SENTENCE_PREFIXES),
            keyword,
            when(keyword != "", col("link")[0]),
        ).alias("before"),
        value.alias("value"),
        concat_ws(
            "", when(keyword != "", col("link")[1]), sample_literal(_SENTENCE_SUFFIXES)
        ).alias("after"),
    )
    span_expr = "named_struct('start', length(before), 'end', length(before || value))"
    return sentence_parts.selectExpr(
        "doc_id",
        "before || value || after AS text",
        f"filter(array({span_expr}), span -> private) AS spans",
    )

"""Synthetic annotated sentences for training the personal-data model when no annotated corpus is available.

Each sentence is a mask filled with hash-selected digits and letters, placed between a prefix and a suffix.
In a mask, `#` is any digit, `N` a digit from 2 to 9, `X` a letter, `H` a hex digit and `L` the Luhn check digit.
"""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.functions.once import with_materialized_columns
from stopflow.llm.personal_formats import extract_digits, passes_luhn
from stopflow.llm.spans import spans_when, record

ALPHABETS = {
    "#": string.digits,
    "N": string.digits[2:],
    "X": string.ascii_lowercase,
    "H": string.hexdigits[:16],
}

# Standalone masks are personal data in any context. Cue-dependent masks need a cue prefix of the same kind.
STANDALONE_MASKS = {
    "email": [
        "XXXXX.XXXX@XXXXXX.com",
        "XXX##@XXXX.XXXXX.org",
        "XXéXX@XXXüXX.de",
        "XXXXX [at] XXXXX [dot] com",
        "XXXX(at)XXXXXX.net",
        "XXXXXX @ XXXXX.org",
        "XXXXX at XXXXXXX dot com",
    ],
    "ip": [
        "1##.##.1##.#",
        "N#.1##.##.1##",
        "N#[.]1##[.]##[.]##",
        "2HHH:HHH:HHHH::HHH:HHHH",
        "2HHH:HHH::HH",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
    ],
    "card": [
        "4##############L",
        "5##############L",
        "4### #### #### ###L",
        "5###-####-####-###L",
        "4###.####.####.###L",
        "37############L",
        "34## ###### ####L",
        "36##-######-###L",
    ],
    "phone": [
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "+1 (N##) N##-####",
        "+1 N## N## ####",
        "+N# ## #### ####",
        "+N# ### #######",
        "0N# #### ####",
        "0N ## ## ## ##",
        "(0N##) ### ####",
    ],
    "national_id": ["N##-##-####", "0##-##-####"],
}
CUE_DEPENDENT_MASKS = {
    "phone": ["N##N######", "N## N## ####", "0N#########", "N##-####", "0N##/#######"],
    "national_id": ["N########", "N## ## ####"],
}
# Dates, times, amounts, coordinates, ISBNs, versions, MAC addresses, packages and handles.
NEGATIVE_MASKS = [
    "20##-0#-1#",
    "19##/1#/0#",
    "1#.0#.20##",
    "0#/2#/19##",
    "20##-1#-2# 1#:##:##",
    "1#:##:##",
    "19##-20##",
    "19## 19## 20##",
    "N ### ###",
    "N## ### ###",
    "N.###.###",
    "N##.###.###",
    "N#####.##",
    "N#.#######",
    "0.#########",
    "978-#-###-#####-#",
    "978##########",
    "N######",
    "N#######",
    "1#########",
    "1############",
    "1###############",
    "9###############",
    "# ## ### # ## #",
    "19## 19## 20## 20##",
    "N.9##.##.#",
    "1.#.#.#.#.#",
    "HH:HH:HH:HH:HH:HH",
    "XXXXXX@#.##.#",
    "XXXXX@latest",
    "XXXX @XXXXXXX",
    "## @ #.##",
]
# Masks that look like personal data and can only be ruled out by their prefix.
HARD_NEGATIVE_MASKS = [
    "N##-N##-####",
    "N##-##-####",
    "#.#.#.##",
    "N#.#.##.1##",
    "4###############",
    "0N# #### ####",
]

CUE_PREFIXES = {
    "email": ["Email: ", "please write to ", "contact "],
    "ip": ["client ", "login from ", "IP address: "],
    "card": ["card number ", "paid with Visa ", "Credit card: "],
    "phone": ["Phone: ", "call me on ", "Tel. ", "my mobile is ", "fax "],
    "national_id": ["SSN: ", "social security number ", "taxpayer id "],
}
NEUTRAL_PREFIXES = [
    "",
    "and then ",
    "it is ",
    "the rest.\n",
    "see also, ",
    "Details: ",
    "as noted [",
]
NUMERIC_PREFIXES = ["in room 12 ", "since 2019 "]
NEGATIVE_CUE_PREFIXES = [
    "order ",
    "Invoice no. ",
    "serial: ",
    "tracking number ",
    "version ",
    "part ",
    "ticket #",
    "section ",
]
SUFFIXES = ["", ".", ", and so on", " for now", "\nNext", "]", ". Then"]


def generate_annotated_examples(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate `num_rows` sentences as `text`, each annotated with its personal-data `spans`, if any."""
    cases = [
        (kind, mask, CUE_PREFIXES[kind] + NEUTRAL_PREFIXES + NUMERIC_PREFIXES)
        for kind in STANDALONE_MASKS
        for mask in STANDALONE_MASKS[kind]
    ]
    cases += [
        (kind, mask, CUE_PREFIXES[kind])
        for kind in CUE_DEPENDENT_MASKS
        for mask in CUE_DEPENDENT_MASKS[kind]
    ]
    cases += [
        (None, mask, NEUTRAL_PREFIXES + NEGATIVE_CUE_PREFIXES)
        for masks in (NEGATIVE_MASKS, *CUE_DEPENDENT_MASKS.values())
        for mask in masks
    ]
    cases += [(None, mask, NEGATIVE_CUE_PREFIXES) for mask in HARD_NEGATIVE_MASKS]
    case_dicts = [
        dict(zip(("kind", "mask", "lead_ins"), case, strict=True)) for case in cases
    ]
    case_array = F.from_json(
        F.lit(json.dumps(case_dicts)),
        "array<struct<kind: string, mask: string, lead_ins: array<string>>>",
    )

    cases_df = spark.range(num_rows).select(
        "id", F.inline(F.array(case_array[(F.col("id") % len(cases)).cast("int")]))
    )
    filled_df = with_materialized_columns(
        cases_df,
        lead_in=_choose_by_hash(F.col("lead_ins"), F.lit(-1)),
        value=_fill_mask(F.col("mask")),
    )
    start = F.length("lead_in")
    span = record(start=start, end=start + F.length("value"), kind=F.col("kind"))
    suffix = _choose_by_hash(F.lit([*SUFFIXES, " 24 hours a day"]), F.lit(-2))
    return filled_df.select(
        F.concat("lead_in", _with_check_digit(F.col("value")), suffix).alias("text"),
        spans_when(F.col("kind").isNotNull(), F.array(span)).alias("spans"),
    )


def _choose_by_hash(options: Column, salt: Column) -> Column:
    return options[F.pmod(F.xxhash64("id", salt), F.size(options)).cast("int")]


def _fill_mask(mask: Column) -> Column:
    alphabets = F.create_map(
        *[F.lit(part) for pair in ALPHABETS.items() for part in pair]
    )
    chars = F.transform(
        F.split(mask, ""),
        lambda char, i: _choose_by_hash(
            F.split(F.coalesce(alphabets[char], char), ""), i
        ),
    )
    return F.array_join(chars, "")


def _with_check_digit(value: Column) -> Column:
    candidates = F.transform(
        F.lit(list(string.digits)), lambda digit: F.replace(value, F.lit("L"), digit)
    )
    valid_number = F.get(
        F.filter(candidates, lambda candidate: passes_luhn(extract_digits(candidate))),
        0,
    )
    return F.when(value.endswith("L"), valid_number).otherwise(value)

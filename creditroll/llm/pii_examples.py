"""Synthetic labelled sentences for fitting the PII detector when no annotated data is available.

In a format, "#" is a random digit, "^" an uppercase letter, "~" a lowercase letter and "%" a
hexadecimal digit. The card and account numbers are test numbers published by their issuers.
"""

import json
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WILDCARDS = {
    "#": "0123456789",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "%": "0123456789abcdef",
}
_GENERIC_TEMPLATES = (
    "{}",
    "and then {} was noted.",
    "See {}, or ask.",
    "Sie schrieb: {}.",
    "12 {} 7",
)
_EMBEDDED_CODE_TEMPLATES = ("ref/{}/view", "AB-{}-7", "x{}9", "0.{} units")
_REFERENCE_NUMBER_TEMPLATES = (
    "Order {} has shipped.",
    "invoice no. {}",
    "Serial: {}",
    "tracking number {}",
)

_VALID_CARDS = (
    "4111111111111111",
    "5555 5555 5555 4444",
    "4012-8888-8888-1881",
    "3782 822463 10005",
)
_INVALID_CARDS = ("4111111111111112", "5555 5555 5555 4445", "4012-8888-8888-1882")
_FORMATTED_PHONES = (
    *("+1 (###) 555-####", "+44 ## #### ####", "+49 ### #######", "+33 6 ## ## ## ##"),
    *("(###) 555-####", "###-555-####", "###.555.####", "06 ## ## ## ##"),
)
_BARE_NUMBERS = ("##########", "#########", "### ### ###", "#### ######", "###########")
_DATES = ("1#/0#/19##", "2#.1#.19##", "19##-0#-1#", "#/#/##")
_DIGESTS = (
    "%" * 31 + "#",
    "#" + "%" * 39,
    "#" + "%" * 63,
    "%%%%%%%#-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
)
_PASSWORDS = ("^~~~~##!", "%" * 17 + "#", "~~#~^#~~#~^~", "~~~~~~#")
_BANK_ACCOUNTS = (
    *(
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
        "NL91 ABNA 0417 1643 00",
    ),
    *("NO93 8601 1117 947", "AT61 1904 3002 3457 3201", "ES9121000418450200051332"),
)
_IP_ADDRESSES = (
    "192.0.2.##",
    "2001:db8::%%%%:%%",
    "2001:db8:%%%%:%%%%:%%%:%%%%:%%:%%%%",
)
_EMAIL_ADDRESSES = (
    *("~~~~.~~~@example.com", "~~~é.~~@example.org", "~~~~ [at] example [dot] com"),
    *("~~~.~~~~##(at)example.net", "~~~~ AT example DOT org"),
)
_ACCESS_KEYS = (
    "AKIA" + "^^#^" * 4,
    "AKIA" + "^" * 16,
    "ghp_" + "~^#~" * 9,
    "sk-" + "^~~#" * 10,
)

# Positive examples: (PII kind, value formats, sentence templates).
PII_EXAMPLES = (
    (
        "card",
        _VALID_CARDS,
        (*_GENERIC_TEMPLATES, "Card number: {}", "paid by Visa {} today"),
    ),
    ("card", _INVALID_CARDS, ("Card number: {}", "my credit card is {}")),
    (
        "phone",
        _FORMATTED_PHONES,
        (*_GENERIC_TEMPLATES, "Call {} after six.", "Tel. {}"),
    ),
    (
        "phone",
        _BARE_NUMBERS,
        ("Phone: {}", "call me on {} tonight", "Telefon {}", "mobile {}."),
    ),
    ("national_id", ("###-##-####",), (*_GENERIC_TEMPLATES, "SSN {}")),
    (
        "national_id",
        ("#########", "### ## ####"),
        ("SSN: {}", "social security number {} is"),
    ),
    ("birth_date", _DATES, ("born on {} in", "Date of birth: {}", "geboren am {}")),
    ("iban", _BANK_ACCOUNTS, (*_GENERIC_TEMPLATES, "IBAN: {}")),
    ("ip", _IP_ADDRESSES, (*_GENERIC_TEMPLATES, "logged in from {} twice")),
    ("email", _EMAIL_ADDRESSES, (*_GENERIC_TEMPLATES, "Write to {} for more.")),
    ("secret", _ACCESS_KEYS, (*_GENERIC_TEMPLATES, "key {} leaked")),
    (
        "secret",
        _PASSWORDS + _DIGESTS,
        ("password={} or", 'token = "{}"', "api_key: {}", "Pwd: {}"),
    ),
    ("secret", _DIGESTS, ("Authorization: Bearer {}", "the secret key is {}")),
)
# Hard negatives that only resemble PII: (value formats, sentence templates).
NON_PII_EXAMPLES = (
    (
        (*_INVALID_CARDS, *_BARE_NUMBERS),
        (
            *_GENERIC_TEMPLATES,
            *_REFERENCE_NUMBER_TEMPLATES,
            *_EMBEDDED_CODE_TEMPLATES,
            "a total of {} tons",
        ),
    ),
    (
        ("###-###-####", "###-##-####", "###.###.####"),
        (*_REFERENCE_NUMBER_TEMPLATES, *_EMBEDDED_CODE_TEMPLATES, "part {}"),
    ),
    (
        ("978-#-##-######-#", "19##-20##", "## ## ##", "###", "##.###.###", "+## ###"),
        _GENERIC_TEMPLATES,
    ),
    (_DATES, (*_GENERIC_TEMPLATES, "Published {}", "last updated on {}.")),
    (
        ("#.##.#", "1#.#.19###.###", "3##.4##.#.#"),
        (*_GENERIC_TEMPLATES, "version {}", "server build {}"),
    ),
    (
        (
            "1#:3#:0#",
            "0#:1#:2#:0#",
            "add::face",
            "DE00 #### #### #### 00",
            "EN##^^^^####",
        ),
        _GENERIC_TEMPLATES,
    ),
    (_DIGESTS, (*_GENERIC_TEMPLATES, "commit {}", "checksum: {}", "id={}")),
    (
        (
            "~~~~-~~~~~-~~~-20##-~~~~~",
            "~~~_~~~~~~_~~~~~_v#_~~",
            "^^^^_^^^^^^_^^^^^^_##",
        ),
        _GENERIC_TEMPLATES,
    ),
    (
        ("~~~~~~~", "^~~~~~~~.", "~~~~~~~~~~"),
        ("Note: {} and", "key: {}", "The secret: {} is"),
    ),
    (
        (*_PASSWORDS, "//example.com/~~~~/##"),
        ("color={}", 'name = "{}"', "https:{}", "Room: {}"),
    ),
)


def generate_synthetic_examples(spark: SparkSession, variants: int = 6) -> DataFrame:
    """Generate `variants` rows of `text` and labelled `spans` per format and sentence template."""
    templates = [
        dict(
            zip(("before", "after"), sentence.split("{}")),
            format=value_format,
            kind=kind,
        )
        for kind, formats, sentences in (
            *PII_EXAMPLES,
            *((None, *entry) for entry in NON_PII_EXAMPLES),
        )
        for value_format, sentence in product(formats, sentences)
    ]
    schema = (
        "array<struct<before: string, format: string, after: string, kind: string>>"
    )
    alphabets = F.create_map(
        *(F.lit(part) for entry in _WILDCARDS.items() for part in entry)
    )

    def fill_wildcard(char: Column, i: Column) -> Column:
        alphabet_index = F.pmod(
            F.hash("id", "before", "format", i), F.length(alphabets[char])
        )
        return F.coalesce(F.substring(alphabets[char], alphabet_index + 1, 1), char)

    return (
        spark.range(variants)
        .select("id", F.inline(F.from_json(F.lit(json.dumps(templates)), schema)))
        .withColumn(
            "value", F.concat_ws("", F.transform(F.split("format", ""), fill_wildcard))
        )
        .withColumns(
            {"start": F.length("before"), "end": F.length(F.concat("before", "format"))}
        )
        .selectExpr(
            "concat(before, value, after) AS text",
            "nvl2(kind, array(struct(kind, start, end)), array()) AS spans",
        )
    )

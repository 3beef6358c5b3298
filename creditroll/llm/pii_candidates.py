"""Candidate span generation and feature extraction for PII detection.

Generators favour recall and may overlap. Their patterns avoid deep backtracking and recursion, so
long runs of letters or digits take linear time. Everything runs as row-level Spark SQL expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditroll.llm.expressions import let, prefix_scan

# Context keywords that typically precede each kind of PII.
CONTEXT_PATTERNS = {
    "email": r"mail|contact|write to|reach|courriel|correo",
    "ip": r"\bip|host|client|server|logged|address",
    "card": r"card|visa|amex|carte|karte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|\bfax|\bcell|móvil",
    "national_id": r"\bssn|social security|taxpayer|\btax id",
    "iban": r"iban|account|konto|compte|cuenta|transfer",
    "birth_date": r"\bborn|birth|\bdob\b|gebur|geboren|\bnée? le|nacid",
    "secret": r"passw|pwd|secret|token|key|bearer",
}
PII_KINDS = tuple(CONTEXT_PATTERNS)
# Context keywords that typically precede a non-PII number or code.
NON_PII_CONTEXT_PATTERN = (
    r"\b(?:order|invoice|version|release|build|isbn|serial|part|ticket|tracking|section|commit"
    r"|checksum|sha|md5|total|price|population|published|updated)\b"
)
CONTEXT_CHARS = 28


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_ipv6(value: Column) -> Column:
    colons, double_colons = (
        F.regexp_count(value, F.lit(separator)) for separator in (":", "::")
    )
    return (colons == 7) & (double_colons == 0) | (colons > 2) & (double_colons == 1)


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, digit).otherwise(
            F.translate(digit, "12345678", "24681357")
        )

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight
    ).cast("array<int>")
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the mod-97 checksum (first four characters moved to the end, letters as 10-35)."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "(.{4})(.+)", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that generates candidates from the leftmost non-overlapping matches of `pattern`.

    It only runs on texts that match the prefilter regex `needs`. `check` validates each match. A
    valid match from a `base` generator is always treated as PII, regardless of the model's score.
    """

    kind: str
    pattern: str
    needs: str = "[0-9]"
    check: Callable[[Column], Column] = F.isnotnull
    base: bool = False


_AT_PATTERN = r"(?:@| ?[\[({<](?i:at)[\])}>] ?| AT )"
_DOT_PATTERN = r"(?:\.| ?[\[({<](?i:dot)[\])}>] ?| (?i:dot) )"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        base=True,
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", check=_is_ipv4, base=True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", check=_is_card, base=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", check=_is_phone, base=True),
    CandidateGenerator(
        "card",
        r"[2-6](?<![0-9]{2})[0-9]{3}([ -]?)(?:(?:[0-9]{4}\1){2}[0-9]{4}|[0-9]{6}\1[0-9]{5})\b",
        check=_is_card,
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(0-9])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:0?[1-9](?:[ .][0-9]{2}){4}"
        r"|(?:\([0-9]{2,4}\)|[0-9]{2,5})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9])",
        check=_is_phone,
    ),
    CandidateGenerator(
        "national_id", r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "birth_date",
        r"[0-9](?<![0-9]{2})[0-9]{0,3}([./-])[0-9]{1,2}\1[0-9]{1,4}(?![0-9])",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        check=_is_iban,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])",
        ":",
        check=_is_ipv6,
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\p{{L}}0-9._+-])[\p{{L}}0-9._+-]++{_AT_PATTERN}[\p{{L}}0-9-]++(?:{_DOT_PATTERN}[\p{{L}}0-9-]++)++",
        needs=r"[@\])}>]| AT ",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=AKIA|ASIA|[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        "[0-9]|A[KS]IA",
    ),
    CandidateGenerator("secret", r"""(?<=[=:] ?["']?)[^\s"',;=:]{6,}+""", "[=:]"),
)

FEATURES = (
    "generator",
    "is_well_formed",
    "length",
    "digits",
    "capitals",
    "small_letters",
    "spaces",
    "dots",
    "dashes",
    "has_known_prefix",
    "has_cue",
    "has_harmless_cue",
    "is_glued_before",
    "is_glued_after",
)


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a text, with `kind`, `start`, `end`, `is_base` and `FEATURES`.

    Offsets are zero-based code point positions, and `end` is exclusive.
    """

    def run_generators(text: Column) -> Column:
        by_prefilter: dict[str, list[Column]] = {}
        for generator_index, generator in enumerate(CANDIDATE_GENERATORS):
            by_prefilter.setdefault(generator.needs, []).append(
                _find_matches(text, generator_index)
            )
        results = (
            F.when(text.rlike(prefilter), F.array(*matches))
            for prefilter, matches in by_prefilter.items()
        )
        return F.array_compact(F.flatten(F.array_compact(F.array(*results))))

    return F.transform(
        F.flatten(F.transform(let(text, run_generators), _placed)),
        _extract_match_features,
    )


def _find_matches(text: Column, generator_index: int) -> Column:
    """Return a generator's matched `values` and the `gaps` around them, or null if none match."""
    pattern = CANDIDATE_GENERATORS[generator_index].pattern

    def add_gaps(values: Column) -> Column:
        fields = {
            "generator": F.lit(generator_index),
            "values": values,
            "gaps": F.split(text, pattern),
        }
        return F.when(F.size(values) > 0, _build_struct(fields))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_gaps)


def _placed(found: Column) -> Column:
    """Return each match with its end offset and surrounding context.

    Spark SQL returns matches without offsets, so they are a cumulative sum of gap and match lengths.
    """
    values, gaps = found["values"], found["gaps"]
    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )

    def build_match(end: Column, i: Column) -> Column:
        return _build_struct(
            {
                "generator": found["generator"],
                "value": values[i],
                "end": end,
                "before": F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARS))),
                "after": F.left(gaps[i + 1], F.lit(2)),
            }
        )

    return F.transform(
        prefix_scan(segment_lengths, lambda acc, length: acc + length), build_match
    )


def _extract_match_features(match: Column) -> Column:
    generator_index = match["generator"]
    value = match["value"]
    left_context = match["before"]

    def dispatch_by_generator(
        build_expr: Callable[[CandidateGenerator], Column],
    ) -> Column:
        return F.coalesce(
            *(
                F.when(generator_index == i, build_expr(g))
                for i, g in enumerate(CANDIDATE_GENERATORS)
            )
        )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def build_candidate(is_well_formed: Column) -> Column:
        feature_values = (
            generator_index,
            is_well_formed,
            F.length(value),
            *map(count_matches, ("[0-9]", "[A-Z]", "[a-z]", " ", r"\.", "-")),
            value.rlike(r"^(?:[+(]|AKIA|ASIA|AIza|gh[opsu]_|[sr]k[-_]|xox[abp]-)"),
            dispatch_by_generator(
                lambda generator: left_context.rlike(CONTEXT_PATTERNS[generator.kind])
            ),
            left_context.rlike(NON_PII_CONTEXT_PATTERN),
            left_context.rlike(r"(?:[\w#$€/]|\w[.,-])\z"),
            match["after"].rlike(r"^(?:[\w%]|[.,/-][0-9])"),
        )
        span = {
            "kind": F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
                generator_index
            ],
            "start": match["end"] - F.length(value),
            "end": match["end"],
            "is_base": F.lit([generator.base for generator in CANDIDATE_GENERATORS])[
                generator_index
            ]
            & is_well_formed,
        }
        features = zip(FEATURES, feature_values, strict=True)
        return _build_struct(
            span | {name: feature.cast("double") for name, feature in features}
        )

    return let(
        dispatch_by_generator(lambda generator: generator.check(value)), build_candidate
    )


def _build_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))

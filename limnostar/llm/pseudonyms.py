"""Format-preserving pseudonymization of PII.

Validated numbers, dates and email local parts are replaced using a keyed permutation over values
of the same format. The mapping is one-to-one and consistent across documents, needs no lookup
table or shuffle, and is reversible with the key.
"""

import re
from collections.abc import Collection

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from limnostar.llm.feistel import FeistelCipher
from limnostar.llm.identifiers import IDENTIFIER_KINDS

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_REWRITE_RESULT_TYPE = pa.struct([("text", pa.string()), ("pseudonyms", _SPANS_TYPE)])


def pseudonymize(
    documents: DataFrame,
    key: bytes,
    kinds: Collection[str] = tuple(IDENTIFIER_KINDS),
    restore: bool = False,
) -> DataFrame:
    """Rewrite ``text`` and add ``pseudonyms``: the kind and code point span of each replacement.

    Card numbers must pass the Luhn check, IBANs must have valid check digits, SSNs and IPv4
    addresses must be in range, and dates must be valid and fall between 1900 and 2099. Invalid
    matches are left unchanged, and every pseudonym passes the same validation. Phone numbers keep
    their country code, and email addresses keep their domain. Ambiguous dates are parsed
    month-first if they use slashes and day-first otherwise.

    All rows and other columns are preserved, but an existing ``pseudonyms`` column is overwritten.
    Null and empty texts are returned unchanged, with no spans. Invalid UTF-8 becomes U+FFFD.

    Args:
        key: A secret key of 16 to 64 bytes.
        restore: Convert pseudonyms back to the original values. The round trip is exact, except
            that a date's zero padding may change, and a date may be misparsed if its day and
            month were not in the default order for its format.
    """
    if not kinds or set(kinds) - set(IDENTIFIER_KINDS):
        raise ValueError(f"choose among the kinds {', '.join(IDENTIFIER_KINDS)}")
    cipher = FeistelCipher(key, inverse=restore)
    alternatives = "|".join(
        f"(?P<{kind}>{IDENTIFIER_KINDS[kind][0]})"
        for kind in IDENTIFIER_KINDS
        if kind in kinds
    )
    # Don't match inside a longer word or decimal number, but allow a time suffix after a date.
    pattern = re.compile(
        rf"(?<!\w)(?:{alternatives})(?:(?=T\d\d:)|(?!\w|\.\d))", re.ASCII
    )

    @arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        results = [
            _replace_identifiers(text.as_py(), pattern, cipher)
            for text in texts.filter(candidate_mask)
        ]
        rewritten = pa.array([text for text, _ in results], texts.type)
        spans = (spans for _, spans in results)
        columns = [
            pc.replace_with_mask(texts, candidate_mask, rewritten),
            pa.array(
                [
                    next(spans) if is_candidate else []
                    for is_candidate in candidate_mask.to_pylist()
                ],
                _SPANS_TYPE,
            ),
        ]
        return pa.StructArray.from_arrays(columns, names=["text", "pseudonyms"])

    result = rewrite(make_valid_utf8("text"))
    return documents.withColumns(
        {"text": result["text"], "pseudonyms": result["pseudonyms"]}
    )


def _replace_identifiers(
    text: str, pattern: re.Pattern, cipher: FeistelCipher
) -> tuple[str, list[tuple]]:
    spans, length_delta = [], 0

    def replace_match(match: re.Match) -> str:
        nonlocal length_delta
        _, handler = IDENTIFIER_KINDS[match.lastgroup]
        pseudonym = handler(match[0], cipher)
        if pseudonym is None:
            return match[0]
        start = match.start() + length_delta
        spans.append((match.lastgroup, start, start + len(pseudonym)))
        length_delta += len(pseudonym) - len(match[0])
        return pseudonym

    return pattern.sub(replace_match, text), spans

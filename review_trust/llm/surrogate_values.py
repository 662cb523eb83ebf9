"""Column expressions that generate format-preserving surrogate values.

A value's `body` is the letters and digits to replace, lower-cased. Its `shape` records only the
class of each character: digit (`9`), hexadecimal digit (`x`) or letter of a particular script.
"""

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from review_trust.llm.entities import ALPHABETS, NameLexicon

ALPHANUMERIC = r"[\p{L}\p{N}]"
NON_ALPHANUMERIC = r"[^\p{L}\p{N}]"
# After this many collisions a format is considered exhausted and surrogates grow by one character.
ATTEMPTS_PER_LENGTH = 17

_HMAC_BLOCK_BYTES = 64
# In a shape, each script is represented by its first letter.
_CHARSETS = {"9": ("0123456789",) * 2, "x": ("0123456789abcdef",) * 2} | {
    letters[0][0]: letters for letters in ALPHABETS.values()
}


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA256 of `message`."""
    key = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        padded_key = bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        digest = F.unhex(F.sha2(F.concat(F.lit(padded_key), digest), 256))
    return digest


def extract_shape(
    key: bytes, lexicon: NameLexicon, kind: Column, body: Column
) -> Column:
    """Return the shape exposed to `draw`. For a given name, this is its successor under `key`."""
    latin, *other_scripts = ALPHABETS
    non_latin_classes = "".join(rf"\p{{Is{script}}}" for script in other_scripts)
    shape = F.regexp_replace(body, rf"[^\d{non_latin_classes}]", ALPHABETS[latin][0][0])
    for script in other_scripts:
        shape = F.regexp_replace(shape, rf"\p{{Is{script}}}", ALPHABETS[script][0][0])
    is_hex = (kind == "ipv6") | (kind == "secret") & body.rlike(
        r"\A\d*+[a-f][\da-f]*+\z"
    )
    return (
        F.when(kind == "given_name", _build_name_successors(key, lexicon)[body])
        .when(kind == "ipv4", "")
        .when(is_hex, F.repeat(F.lit("x"), F.length(body)))
        .otherwise(F.regexp_replace(shape, r"\d", "9"))
    )


def draw(
    kind: Column, shape: Column, scope: Column, entity_digest: Column, attempt: Column
) -> Column:
    """Generate a candidate surrogate body, seeded by the secret `entity_digest` and `attempt`.

    `scope` holds the preserved characters that a checksum covers: a card's first digit or an
    IBAN's country code.
    """

    def random_int(index: Column, upper_bound: Column | int) -> Column:
        return F.pmod(
            F.xxhash64(entity_digest, attempt, index), F.lit(upper_bound)
        ).cast("int")

    def random_char(char_class: Column, index: Column) -> Column:
        charset = _literal_map(_CHARSETS)[char_class][index % 2]
        return F.substring(charset, random_int(index, F.length(charset)) + 1, 1)

    padding = F.repeat(
        F.right(shape, F.lit(1)), F.floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")
    )
    body = F.array_join(
        F.transform(F.split(F.concat(shape, padding), ""), random_char), ""
    )
    octets = [
        random_int(F.lit(0), 223) + 1,
        *(random_int(F.lit(i), 256) for i in (1, 2, 3)),
    ]
    return (
        F.when(kind == "given_name", shape)
        .when(kind == "ipv4", F.concat_ws(".", *octets))
        .when(kind == "card", _with_luhn_digit(scope, F.substr(body, F.lit(2))))
        .when(kind == "iban", _with_iban_check_digits(scope, F.substr(body, F.lit(3))))
        .otherwise(body)
    )


def apply_original_format(kind: Column, original: Column, body: Column) -> Column:
    """Apply the separators and capitalisation of the original mention to a surrogate body."""
    original_chars = F.regexp_extract_all(original, F.lit(ALPHANUMERIC), 0)
    is_upper = original.rlike(r"\p{Lu}") & ~original.rlike(r"\p{Ll}")
    cased_chars = F.zip_with(
        F.split(F.when(is_upper, F.upper(body)).otherwise(body), ""),
        original_chars,
        lambda new, old: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(kind == "given_name", F.initcap(body))
        .when(kind == "ipv4", body)
        .otherwise(interleave(F.split(original, ALPHANUMERIC), cased_chars))
    )


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two arrays into one string, starting with `left`."""
    return F.array_join(F.zip_with(left, right, lambda x, y: F.concat_ws("", x, y)), "")


def _build_name_successors(key: bytes, lexicon: NameLexicon) -> Column:
    """Map each given name to the next name of the same script and gender, in cyclic HMAC order."""
    pairs = []
    for names in lexicon.given_names.values():
        order = sorted(
            names.lower().split(), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        pairs += map(":".join, zip(order, order[1:] + order[:1]))
    return F.str_to_map(F.lit(",".join(pairs)))


def _literal_map(entries: dict) -> Column:
    values = [
        list(value) if isinstance(value, tuple) else value for value in entries.values()
    ]
    return F.map_from_arrays(F.lit(list(entries)), F.lit(values))


def _with_luhn_digit(first_digit: Column, digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.split(F.reverse(F.concat(first_digit, digits)), ""), apply_luhn_weight
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(F.lpad((98 - remainder).cast("string"), 2, "0"), account)

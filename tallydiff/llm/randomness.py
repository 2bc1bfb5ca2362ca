"""Statistical randomness tests for short tokens, implemented as column expressions.

Under its inferred encoding, a random token yields three approximately standard normal statistics.
Words, names and paths have a per-character bias, so their statistics grow with the square root of
their length. The null hypothesis is that a token is such natural text, and the p-value is the
probability that natural text looks at least this random. Short tokens never give strong evidence.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydiff.llm.matches import let

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_DIGITS = string.digits
# Name, regex and alphabet of each encoding. The first regex to match the entire token is used.
# Single-case tokens are tested against both cases, so that plain words are far from uniform.
_ENCODINGS = (
    ("hex", "[0-9a-f]+", _DIGITS + "abcdef"),
    ("hex_upper", "[0-9A-F]+", _DIGITS + "ABCDEF"),
    ("one_case", "[a-z]+|[A-Z]+", _UPPER + _LOWER),
    ("letters", "[A-Za-z]+", _UPPER + _LOWER),
    ("base32", "[A-Z2-7]+", _UPPER + "234567"),
    ("base36", "[0-9a-z]+", _DIGITS + _LOWER),
    ("base36_upper", "[0-9A-Z]+", _DIGITS + _UPPER),
    ("base62", "[0-9A-Za-z]+", _DIGITS + _UPPER + _LOWER),
    ("base64", "[0-9A-Za-z+/]+", "+/" + _DIGITS + _UPPER + _LOWER),
    ("base64_url", "[0-9A-Za-z_-]+", "-_" + _DIGITS + _UPPER + _LOWER),
    ("mixed", "[0-9A-Za-z+/_-]+", "+/-_" + _DIGITS + _UPPER + _LOWER),
)
TOKEN_CHARACTER = "[0-9A-Za-z+/_-]"
# Assumed minimum z-score norm of natural text, divided by the square root of the token length.
_NATURAL_TEXT_DISTANCE = 0.8


def infer_encoding(token: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of the narrowest encoding that matches the token."""
    return F.coalesce(
        *(
            F.when(
                token.rlike(f"^(?:{pattern})$"),
                F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")),
            )
            for name, pattern, alphabet in _ENCODINGS
        )
    )


def compute_randomness_scores(token: Column, alphabet: Column) -> Column:
    """Compute the ``uniformity``, ``runs`` and ``serial`` z-scores of a token of length >= 2."""
    n = F.length(token).cast("double")
    k = F.length(alphabet).cast("double")
    centred = F.transform(
        F.split(token, ""), lambda s: F.position(s, alphabet) - (k + 1) / 2
    )
    adjacent_products = let(
        centred,
        lambda values: F.zip_with(
            F.slice(values, 1, F.size(values) - 1),
            F.slice(values, 2, F.size(values) - 1),
            lambda a, b: a * b,
        ),
    )

    def compute_z_scores(products: Column) -> Column:
        # A run above or below the alphabet midpoint ends where adjacent values differ in sign.
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        variance = (k * k - 1) / 12
        return F.struct(
            _uniformity_z_score(token, alphabet, n, k).alias("uniformity"),
            ((2 * sign_changes - (n - 1)) / F.sqrt(n - 1)).alias("runs"),
            (_array_sum(products) / variance / F.sqrt(n - 1)).alias("serial"),
        )

    return let(adjacent_products, compute_z_scores)


def natural_text_p_value(token: Column, alphabet: Column) -> Column:
    """Return the probability that natural text of the same length looks at least as random."""
    distance = let(
        compute_randomness_scores(token, alphabet),
        lambda z: F.sqrt(z["uniformity"] ** 2 + z["runs"] ** 2 + z["serial"] ** 2),
    )
    return let(distance - _NATURAL_TEXT_DISTANCE * F.sqrt(F.length(token)), _normal_cdf)


def _uniformity_z_score(
    token: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Compute Pearson's chi-squared over the alphabet as a z-score (Wilson-Hilferty transform)."""
    squares = F.transform(
        F.split(alphabet, ""), lambda s: (n - F.length(F.replace(token, s))) ** 2
    )
    chi_squared = _array_sum(squares) * k / n - n
    variance = 2 / (9 * (k - 1))
    return (F.cbrt(chi_squared / (k - 1)) - 1 + variance) / F.sqrt(variance)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF with a logistic curve (Bowling et al. 2009), to within 0.0002."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z**3))

"""String normalisation for matching inconsistently formatted names."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, translate, trim


def normalise_ascii(column: str) -> Column:
    """Trim spaces and uppercase ASCII letters, leaving other letters unchanged."""
    return translate(trim(column), ascii_lowercase, ascii_uppercase)


def normalise_unicode(column: str) -> Column:
    """Trim spaces, uppercase all letters and normalise to Unicode NFC.

    Spark has no built-in Unicode normalisation, so this uses a UDF. Apply it to distinct names only.
    """

    @arrow_udf("string")
    def normalise_batch(names: pa.Array) -> pa.Array:
        def normalise_value(text: str) -> str:
            uppercased = unicodedata.normalize("NFD", text).casefold().upper()
            return unicodedata.normalize("NFC", uppercased)

        return pa.array(
            [text and normalise_value(text) for text in names.to_pylist()], pa.string()
        )

    return normalise_batch(trim(column))

"""Format weights in the plain decimal notation required by the network text format."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def format_plain_decimal(weight: Column | str) -> Column:
    """Format a double as the shortest round-trip decimal with no exponent, e.g. 2, 0.5, 0.0002.

    Casting to string is unsuitable: it switches to scientific notation, and before Java 19 it
    prints more digits than needed, such as 1.9999999999999998E23 for 2E23.
    """

    @F.arrow_udf("string")
    def format_weights(weights: pa.Array) -> pa.Array:
        encoded = weights.dictionary_encode()
        # Adding zero normalizes -0.0 to 0.0; the format does not allow signed weights.
        formatted = [
            np.format_float_positional(value + 0.0, unique=True, trim="-")
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(formatted, pa.string()).take(encoded.indices)

    return format_weights(weight)

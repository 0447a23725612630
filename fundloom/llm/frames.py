"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import iter_text_slices

_ID_FILTER_WORDS = 1 << 20


def clean_text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key(*columns: Column | str) -> Column:
    """Return a null-safe 64-bit hash key over the given columns."""
    return F.xxhash64(
        *(part for column in columns for part in (F.isnull(column), column))
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often or where ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Wrap a function over Arrow string arrays in a UDF that processes its input in slices of bounded size."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, result_type)


def make_struct_array(**fields: Sequence | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def filter_by_ids(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the documents whose integer ``doc_id`` appears in ``selected``, which can be arbitrarily large.

    A bounded-size bitset of the ids' low bits is broadcast as a prefilter to keep most other texts out of the shuffle.
    """
    word_index = F.shiftright("doc_id", 6).bitwiseAND(_ID_FILTER_WORDS - 1)
    bit_mask = F.expr("shiftleft(1L, int(doc_id & 63))")
    bitset = selected.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    packed = pack_rows(documents, doc_id=F.col("doc_id"), word=word_index).join(
        F.broadcast(bitset), "word"
    )
    # Use an inner join because Spark would push a semi join below the bitset filter.
    ids = selected.select("doc_id").distinct()
    return unpack_rows(
        packed.where(F.col("bits").bitwiseAND(bit_mask) != 0).join(ids, "doc_id")
    )


def pack_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add temporary columns, avoiding name collisions with the input columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items())
    )


def unpack_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``pack_rows`` and append ``result_cols``, replacing columns of the same name."""
    retained = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in retained),
        *(col.alias(name) for name, col in result_cols.items())
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name. The struct is evaluated once."""
    packed = pack_rows(df, result=struct)
    return unpack_rows(
        packed,
        **{
            name: F.col("result")[name]
            for name in packed.schema["result"].dataType.names
        }
    )

"""Small corpora for the operator tests. All texts are made up."""

from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])

ODD_TEXTS = [None, "", " ", "\n", "a  b   c \n\n d\x1c!\x1c x\x85y   z\t\t", "  lead", "trail   ",
             "naïve 😀😀 ’s it's I'LL", "12345 ١٢٣ ½²", "a<|endoftext|> b", "ΑΣ ΣΑΣ. İI",
             "word " * 30_000, "x" * 20_000]


def documents(spark, rows, partitions: int = 3):
    """A documents table with columns whose names clash with results."""
    wide = [(i, t, "score", "Doc") for i, t in rows]
    schema = T.StructType([*DOCUMENTS.fields, T.StructField("score", T.StringType()),
                           T.StructField("DOC_ID", T.StringType())])
    return spark.createDataFrame(wide, schema).repartition(partitions)


def by_id(df, *columns):
    return sorted((tuple(r[c] for c in ("doc_id", *columns)) for r in df.collect()),
                  key=lambda r: (r[0] is not None, r[0] or 0, str(r[1:])))

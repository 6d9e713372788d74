"""Lines that recur across documents but for a few variable fields, found with a log-template tree.

The tree has a fixed depth: a line's number of tokens, then its first tokens, in which those with digits count as one.
Within a leaf, the documents that have a token at its position are counted.  A line has two templates.  The narrow one
keeps every token that enough documents have.  The wide one keeps only the commonest tokens of the line, however
large the leaf is, so that fields stay variable whose single values are common too.  A template that many documents
have is boilerplate: it is kept in the first document and dropped from the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.tables import stored

LEADING_TOKENS = 3
MIN_DOCUMENTS = 5
#: The share of tokens after the leading ones, which a leaf's lines have in common anyway, that must be constant in a template.
CONSTANT_SHARE = 0.6
#: A wide template is boilerplate if so many of the documents with its rarest token have all of it: common words alone don't make one.
TOGETHER_SHARE = 0.5
VARIABLE = "<*>"


#: Tokens are what white space separates; a split at one plain character needs no regular expression.
TOKENS = r"array_remove(split(translate(content, '\t\u000B\u000C\r', '    '), ' '), '')"


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, leading: int = LEADING_TOKENS,
                    constant: float = CONSTANT_SHARE) -> DataFrame:
    """``(doc_id, dropped)``: line numbers, from 0, of lines whose template ``min_documents`` or more documents have.

    The smallest of these documents keeps its lines and has no row for them.  Lines without a token are never dropped.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.withColumn("tokens", F.expr(TOKENS)).where(r"content rlike '\\S'")
    leaf = F.xxhash64(F.size("tokens"), F.expr(f"transform(slice(tokens, 1, {leading}), t -> if(t rlike '[0-9]', '{VARIABLE}', t))"))
    lines = lines.select("doc_id", "line", leaf.alias("leaf"), "content")
    # the small tables are stored, so that a join deals out both sides anew and Spark can split a very common key
    leaves = stored(lines.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("leaf"))
    common = lines.join(leaves, "leaf", "left_semi")
    common = stored(common.select("doc_id", "line", "leaf", F.expr(TOKENS).alias("tokens")))
    fields = common.select("doc_id", "line", "leaf", F.posexplode("tokens").alias("position", "token"))
    known = fields.select("leaf", "position", "token", "doc_id").distinct().groupBy("leaf", "position", "token").agg(F.count("*").alias("n"))
    known = stored(known.where(F.col("n") >= min_documents))
    fields = fields.join(known, ["leaf", "position", "token"], "left")
    field = F.struct("position", "token", F.coalesce("n", F.lit(0)).alias("n"))
    found = fields.groupBy("doc_id", "line", "leaf").agg(F.array_sort(F.collect_list(field)).alias("fields"))
    found = found.withColumn("judged", F.expr(f"slice(fields.n, {leading + 1}, size(fields))"))
    # the count of the rarest token that the wide template needs for its constant share; a line of leading tokens needs them all
    rarest = f"if(size(judged) = 0, array_min(fields.n), get(sort_array(judged, false), int(ceil({constant} * size(judged))) - 1))"
    found = found.withColumn("rarest", F.expr(rarest))
    found = found.where(F.col("rarest") >= min_documents)
    template = f"struct(xxhash64(transform(fields, f -> if(f.n >= {{}}, f.token, '{VARIABLE}'))) as template, bigint({{}}) as needed)"
    narrow, wide = template.format(min_documents, min_documents), template.format("rarest", f"greatest({min_documents}, ceil({TOGETHER_SHARE} * rarest))")
    templates = stored(found.select("doc_id", "line", "leaf", F.expr(f"inline(array_distinct(array({narrow}, {wide})))")))
    keys = ["leaf", "template", "needed"]
    boilerplate = templates.select(*keys, "doc_id").distinct().groupBy(keys).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    boilerplate = stored(boilerplate.where("n >= needed").select(*keys, "first"))
    return templates.join(boilerplate, keys).where("doc_id != first").groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))


def without_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the recurring lines, and with ``n_dropped_lines`` as a last column.

    Every row stays, also one that loses all its lines: its text is then empty.  Null texts and
    rows without an id stay as they are.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).where("doc_id is not null")
    found = recurring_lines(rows, min_documents).select(F.col("doc_id").alias("__document"), F.col("dropped").alias("__dropped"))
    joined = docs.join(found, docs[doc_id] == found["__document"], "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, k: ~F.array_contains("__dropped", k)), "\n")
    joined = joined.withColumn(text, F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(kept))
    return joined.select(*docs.columns, F.coalesce(F.size("__dropped"), F.lit(0)).alias("n_dropped_lines"))

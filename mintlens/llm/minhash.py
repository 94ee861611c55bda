"""One-permutation MinHash fingerprints built from SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 128
BITS = 4
SHIFT = 64 - 7  # the top seven bits of a hash name its bin
PROBES = 12
SHINGLE_WORDS = 5


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: eight longs that hold the low bits of 128 bin minima of ``text``.

    Every five-word shingle (a shorter text: its words together) is hashed
    once; the top bits choose a bin and each bin keeps its least hash.  An empty
    bin takes the value of the first filled bin in its own random order of the
    others (optimal densification), hashed again with the bin's number so that
    copies of one value do not agree with another's all at once.  Equal sets
    give equal fingerprints of full length.  Case is folded, and words are
    separated by white space.  A null text counts as empty.
    """
    empties = ", ".join(f"{((b + 1) << SHIFT) - 1}L" for b in range(-BINS // 2, BINS // 2))

    def bin_value(number: str) -> str:
        return f"nullif(_m[int({number})], _e[int({number})])"

    # A few hashed probes nearly always find a filled bin; an odd stride then visits every bin.
    probes = ", ".join(bin_value(f"pmod(xxhash64(i, {k}), {BINS})") for k in range(PROBES))
    every = bin_value(f"(i * 37 + j * (2 * i + 1)) % {BINS}")
    words = [f"_w[i{f' + {k}' if k else ''}]" for k in range(SHINGLE_WORDS)]
    kept = rows.columns
    step = rows.selectExpr(
        "*", f"transform(split(trim(lower(coalesce(`{text}`, ''))), '\\\\s+'), w -> xxhash64(w)) AS _w")
    step = step.selectExpr("*", f"""sort_array(concat(array({empties}), if(size(_w) < {SHINGLE_WORDS}, array(
        aggregate(_w, 0L, (a, w) -> xxhash64(a, w))), transform(sequence(0, size(_w) - {SHINGLE_WORDS}), i -> xxhash64(
        {', '.join(words)}))))) AS _s""").drop("_w")
    step = step.selectExpr("*", f"""filter(_s, (x, i) -> i = 0 OR shiftright(x, {SHIFT}) <> shiftright(_s[i - 1], {SHIFT}))
        AS _m""", f"array({empties}) AS _e").drop("_s")
    step = step.selectExpr("*", f"""transform(_m, (x, i) -> if(x <> _e[i], x, xxhash64(i, coalesce({probes},
        filter(transform(sequence(0, {BINS - 1}), j -> {every}), y -> y IS NOT NULL)[0])))) AS _d""").drop("_m", "_e")
    packed = ", ".join("|".join(f"shiftleft(_d[{16 * k + j}] & 15, {4 * (15 - j)})" for j in range(16)) for k in range(BINS // 16))
    return step.selectExpr(*(f"`{c}`" for c in kept), f"array({packed}) AS `{name}`")


def as_text(fingerprint: str) -> Column:
    """The packed bits as 128 hexadecimal digits."""
    return F.concat(*[F.lpad(F.lower(F.hex(F.col(fingerprint)[k])), 16, "0") for k in range(BINS // 16)])


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprints, 0 to 1.

    Low-order bits also agree by chance, once in sixteen bins; that share is taken out.
    """
    apart = []
    for k in range(BINS // 16):
        x = f"(`{a}`[{k}] ^ `{b}`[{k}])"
        apart.append(f"bit_count(({x} | shiftrightunsigned({x}, 1) | shiftrightunsigned({x}, 2) | shiftrightunsigned({x}, 3))"
                     f" & {0x1111111111111111}L)")
    chance = 1 / (1 << BITS)
    return F.expr(f"greatest(0D, (({BINS} - ({' + '.join(apart)})) / {BINS}D - {chance}D) / {1 - chance}D)")


def with_next_text(docs: DataFrame, group_rows: int = 2000, most_groups: int = 100_000) -> DataFrame:
    """Add the text and fingerprint of the next document by doc_id; the first follows the last.

    ``docs`` has ``doc_id, text, fp``.  Ids are cut into ranges of about
    ``group_rows`` documents, sized by the middle half of the ids so that stray ids do
    not matter.  The first document of each range is sent to the range before it as well, so
    texts move once.  There are ``most_groups`` ranges at most, apart from strays, which bounds
    the broadcast list of first documents.
    """
    q = docs.agg(F.count("doc_id"), F.percentile_approx("doc_id", [0.25, 0.75], 10_000)).first()
    rows, (low, high) = q[0], q[1] or (0, 1)
    width = max(1, round((high - low) / max(1, rows / 2) * max(group_rows, rows / most_groups)))
    group = F.floor(F.col("doc_id") / F.lit(width))
    firsts = docs.groupBy(group.alias("g")).agg(F.min("doc_id").alias("doc_id"))
    chain = firsts.selectExpr("doc_id", "coalesce(lag(g) OVER (ORDER BY doc_id NULLS FIRST), max(g) OVER (), -1) AS before",
                              "row_number() OVER (ORDER BY doc_id NULLS FIRST) = 1 AS wraps")
    marked = docs.withColumn("g", F.coalesce(group, F.lit(-1))).join(
        F.broadcast(chain.withColumnRenamed("doc_id", "first_id")), F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    copies = F.expr("""if(before IS NULL, array(struct(g AS g, false AS copy)),
                          array(struct(g AS g, false AS copy), struct(before AS g, true AS copy)))""")
    spread = marked.select("doc_id", "text", "fp", F.explode(copies).alias("to")).select(
        "doc_id", "text", "fp", "to.g", "to.copy")
    order = "OVER (PARTITION BY g ORDER BY copy, doc_id NULLS FIRST, text, fp)"
    return spread.selectExpr("doc_id", "text", "fp", "copy", f"lead(text) {order} AS next_text",
                             f"lead(fp) {order} AS next_fp").where("NOT copy").drop("copy")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose second half is taken from the next document.

    ``docs`` needs ``doc_id, text``.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``; a null text counts as empty, a
    single document follows itself, and null ids come first.
    """
    plain = with_fingerprint(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), "text", "fp")
    pairs = with_next_text(plain).withColumn("n_chars", F.length("text").cast("long"))
    edited = pairs.selectExpr("doc_id", "n_chars", "fp", "next_fp", """concat(left(text, int(n_chars - n_chars div 2)),
        left(next_text, int(n_chars div 2))) AS edited""")
    return with_fingerprint(edited, "edited", "edited_fp").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("fp").alias("fingerprint"),
        as_text("edited_fp").alias("edited_fingerprint"), likeness("fp", "edited_fp").alias("near_edited"),
        likeness("fp", "next_fp").alias("near_next"))

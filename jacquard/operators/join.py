"""Similarity self-join by filter and verify.

Plan, for records ``(rec_id, tokens, n)`` and postings ``(sig, rec_id, n, pos)``:

1. **Collapse identical records.** Records with the same token set (or the
   same token list, for segment signatures) form a group represented by its
   smallest id. Only representatives take part in candidate generation, so
   a title repeated by a third of the corpus costs one posting per
   signature instead of a quadratic blow-up. Pairs inside a group score 1
   and are emitted as part of the result.
2. **Optional cap.** Signatures held by more than ``max_postings`` records
   (counted with group sizes) are dropped before pairing.
3. **Candidates.** An equi-join of postings on (sig, length band). A record
   of size n can only reach Jaccard τ with sizes ceil(τ·n) .. floor(n/τ),
   so the smaller side of a pair is replicated to the (at most two) bands
   its partners can fall in, and the exact size condition is checked in the
   join. Splitting by band breaks up long posting lists. Postings also carry
   a short parity sketch of their record's token set, which tells most
   dissimilar pairs apart inside the join, so these are never shuffled.
   Through a rarest-first index, short sets are paired by two or three frequent
   tokens at once instead of one: such lists stay short where a single frequent
   token's grows with the corpus.
4. **Deduplicate, then filter by position.** Pairs are grouped once, keeping
   the first shared token's positions; in a global token order the overlap
   is then at most min(n_a - pos_a, n_b - pos_b), which prunes pairs that
   cannot reach τ before any token array is fetched.
5. **Verify.** Token arrays are joined in and set Jaccard is checked.
6. **Expand** representative pairs back to record pairs.

No step collects a group, and every shuffle is keyed on something adaptive
execution can split if it turns out skewed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jacquard.functions.similarity import jaccard, set_overlap
from jacquard.functions.thresholds import (
    band_of,
    max_partner_length,
    passes_position_bound,
    prefix_length,
)
from jacquard.operators.frequent import combined_keys, frequent_tokens

#: Longs of a token set's sketch: enough bits to tell apart sets of some hundred tokens.
SKETCH_WORDS = 4
#: Most tokens of a set that is paired by several shared tokens; larger ones would have too many combinations.
MOST_COMBINED = 24


@dataclass
class JoinParts:
    """Intermediate tables of a self-join, before expansion to records.

    members:  (rec_id, rep)           every record and its group representative
    groups:   (rep, mult)             group sizes
    joinable: (rep)                   representatives with at least one usable signature
    rep_pairs:(a, b, similarity)      verified pairs of representatives, a < b
    """

    members: DataFrame
    groups: DataFrame
    joinable: DataFrame
    rep_pairs: DataFrame


def group_identical(recs: DataFrame, key: str = "set") -> tuple[DataFrame, DataFrame]:
    """Group records with identical token sets (``key="set"``) or identical
    token lists (``key="list"``). Returns ``(members(rec_id, rep),
    groups(rep, mult))``; rep is the group's smallest rec_id."""
    if key == "set":
        k = F.array_join(F.array_sort("tokens"), " ")
    elif key == "list":
        k = F.array_join("words", " ")
    else:
        raise ValueError(f"unknown group key {key!r}")
    keyed = recs.select("rec_id", k.alias("gkey"))
    groups = keyed.groupBy("gkey").agg(F.min("rec_id").alias("rep"), F.count(F.lit(1)).alias("mult"))
    members = keyed.join(groups.select("gkey", "rep"), "gkey").select("rec_id", "rep")
    return members, groups.select("rep", "mult")


def representative_postings(postings: DataFrame, groups: DataFrame,
                            max_postings: int | None = None,
                            list_sizes: DataFrame | None = None) -> DataFrame:
    """Postings of representatives only, each weighted by its group size;
    with a cap, signatures held by more records than the cap are dropped.
    List sizes come from ``list_sizes(sig, freq)`` when the postings are a
    trimmed view of longer lists, else from the postings themselves."""
    rep_post = postings.join(groups.withColumnRenamed("rep", "rec_id"), "rec_id")
    if max_postings is not None and list_sizes is not None:
        keep = list_sizes.where(F.col("freq") <= int(max_postings)).select("sig")
        return rep_post.join(keep, "sig", "left_semi")
    if max_postings is not None:
        sizes = rep_post.groupBy("sig").agg(F.sum("mult").alias("len"))
        keep = sizes.where(F.col("len") <= int(max_postings)).select("sig")
        rep_post = rep_post.join(keep, "sig", "left_semi")
    return rep_post


def parity_sketch(tokens: str, words: int = SKETCH_WORDS) -> list[Column]:
    """``words`` longs whose bits are the parities of the tokens hashed to
    them. Each token that only one of two sets holds flips one bit, so sketches
    never differ in more bits than the sets do in tokens."""
    place = f"shiftleft(1L, cast(pmod(xxhash64(t) div {words}, 64) as int))"
    return [F.expr(f"aggregate({tokens}, 0L, (s, t) -> s ^ if(pmod(xxhash64(t), {words}) = {i}, {place}, 0L))")
            for i in range(words)]


def candidate_pairs(rep_post: DataFrame, tau: float | None, positional: bool = False,
                    recs: DataFrame | None = None) -> DataFrame:
    """Distinct candidate pairs ``(a, b, n_a, n_b)`` sharing a signature.

    With ``tau`` set, pairs are oriented smaller-first (size, then id) and
    the length filter is part of the join; with ``tau=None`` every pair
    sharing a signature is returned, oriented a < b. With ``recs(rec_id,
    tokens)`` too, pairs whose sketches already rule out τ are dropped in the
    join."""
    base = rep_post.select("sig", "rec_id", "n", "pos")
    if tau is None:
        a = base.select("sig", F.col("rec_id").alias("a"), F.col("n").alias("n_a"))
        b = base.select("sig", F.col("rec_id").alias("b"), F.col("n").alias("n_b"))
        return a.join(b, "sig").where(F.col("a") < F.col("b")).select("a", "b", "n_a", "n_b").distinct()
    marks = [f"mark{i}" for i in range(SKETCH_WORDS)] if recs is not None else []
    if marks:
        sketches = recs.select("rec_id", *[c.alias(m) for c, m in zip(parity_sketch("tokens"), marks)])
        base = base.join(sketches, "rec_id")
    hi = max_partner_length("n", tau)
    a = base.select(
        "sig", F.col("rec_id").alias("a"), F.col("n").alias("n_a"), F.col("pos").alias("pos_a"),
        hi.alias("hi"),
        F.explode(F.sequence(band_of("n", tau), band_of(hi, tau))).alias("band"),
        *[F.col(m).alias(f"{m}_a") for m in marks],
    )
    b = base.select(
        "sig", F.col("rec_id").alias("b"), F.col("n").alias("n_b"), F.col("pos").alias("pos_b"),
        band_of("n", tau).alias("band"), *[F.col(m).alias(f"{m}_b") for m in marks],
    )
    oriented = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
    joined = a.join(b, ["sig", "band"]).where(oriented & (F.col("n_b") <= F.col("hi")))
    if marks:
        # Jaccard ≥ τ allows (1 - τ) / (1 + τ) of both sizes to differ; the margin covers rounding.
        apart = sum((F.bit_count(F.col(f"{m}_a").bitwiseXOR(F.col(f"{m}_b"))) for m in marks), F.lit(0))
        joined = joined.where(apart * (1.0 + tau) <= (F.col("n_a") + F.col("n_b")) * (1.0 - tau) + 0.001)
    if positional:
        firsts = joined.groupBy("a", "b", "n_a", "n_b").agg(
            F.min("pos_a").alias("pos_a"), F.min("pos_b").alias("pos_b")
        )
        return firsts.where(passes_position_bound("n_a", "pos_a", "n_b", "pos_b", tau)).select(
            "a", "b", "n_a", "n_b"
        )
    return joined.select("a", "b", "n_a", "n_b").distinct()


def tokens_at_once(tau: float) -> int:
    """How many shared tokens pair two short sets. More make shorter lists but
    more combinations, and prefixes are longer at a low τ."""
    return 1 if tau < 0.5 else 3 if tau < 0.7 else 2


def combined_candidates(rep_post: DataFrame, recs: DataFrame, freqs: DataFrame, tau: float) -> DataFrame:
    """Candidate pairs ``(a, b, n_a, n_b)``, among them every pair at or above τ,
    from rarest-first prefixes ``rep_post`` at τ; ``freqs(token, freq)`` gave their order.

    Sets of up to ``MOST_COMBINED`` tokens meet by one rare token of their prefixes or
    by several frequent ones at once (see ``operators.frequent``). Pairs with a larger
    set meet by any one token."""
    most = tokens_at_once(tau)
    if most == 1:
        return candidate_pairs(rep_post, tau, True, recs)
    large = candidate_pairs(rep_post.where(F.col("n") >= int(tau * MOST_COMBINED)), tau, True, recs)
    frequent = frequent_tokens(freqs)
    short = rep_post.where(F.col("n") <= MOST_COMBINED)
    marks = [c.alias(f"mark{i}") for i, c in enumerate(parity_sketch("tokens", 2))]
    sets = recs.where(F.col("n") <= MOST_COMBINED).select("rec_id", "n", "tokens", *marks)
    single = short.where(frequent.rare("sig")).select("rec_id", F.xxhash64("sig").alias("key")).join(sets.drop("tokens"), "rec_id")
    several = combined_keys(sets.join(short.select("rec_id").distinct(), "rec_id", "left_semi"), frequent, tau, most)
    return large.where(F.col("n_b") > MOST_COMBINED).unionByName(pairs_with_equal_keys(single.unionByName(several), tau))


def pairs_with_equal_keys(keyed: DataFrame, tau: float) -> DataFrame:
    """Distinct pairs ``(a, b, n_a, n_b)``, smaller set first, of ``keyed(key, rec_id,
    n, mark…)`` with a key in common that can reach τ by their sizes and sketches."""
    marks = [c for c in keyed.columns if c.startswith("mark")]
    a, b = (keyed.select("key", F.col("rec_id").alias(x), F.col("n").alias(f"n_{x}"), *[F.col(m).alias(f"{m}_{x}") for m in marks])
            for x in "ab")
    oriented = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
    apart = sum((F.bit_count(F.col(f"{m}_a").bitwiseXOR(F.col(f"{m}_b"))) for m in marks), F.lit(0))
    near = apart * (1.0 + tau) <= (F.col("n_a") + F.col("n_b")) * (1.0 - tau) + 0.001
    return a.join(b, "key").where(oriented & (F.col("n_b") * tau <= F.col("n_a") + 0.001) & near).select(
        "a", "b", "n_a", "n_b").distinct()


def verify_pairs(pairs: DataFrame, recs: DataFrame, tau: float) -> DataFrame:
    """Attach both token arrays and keep pairs with set Jaccard ≥ τ.
    Returns ``(a, b, similarity)``."""
    toks = recs.select("rec_id", "tokens")
    ta = toks.select(F.col("rec_id").alias("a"), F.col("tokens").alias("t_a"))
    tb = toks.select(F.col("rec_id").alias("b"), F.col("tokens").alias("t_b"))
    scored = pairs.join(ta, "a").join(tb, "b").withColumn(
        "similarity", jaccard(set_overlap("t_a", "t_b"), "n_a", "n_b")
    )
    return scored.where(F.col("similarity") >= F.lit(float(tau))).select("a", "b", "similarity")


def self_join_parts(recs: DataFrame, postings: DataFrame, tau: float | None, *,
                    max_postings: int | None = None, positional: bool = False,
                    group_key: str = "set", verify: bool = True,
                    list_sizes: DataFrame | None = None,
                    frequencies: DataFrame | None = None) -> JoinParts:
    """Candidate generation and verification at representative level. With the
    ``frequencies`` that ordered rarest-first prefixes at τ, short sets are
    paired by several tokens at once."""
    recs = recs.where(F.col("n") > 0)
    members, groups = group_identical(recs, group_key)
    rep_post = representative_postings(postings, groups, max_postings, list_sizes)
    joinable = rep_post.select(F.col("rec_id").alias("rep")).distinct()
    # The positional bound needs the first shared token in the global order.
    # A cap on rarest-first lists (``list_sizes``) keeps it; other caps may not.
    use_position = positional and verify and (max_postings is None or list_sizes is not None)
    if frequencies is not None and verify and max_postings is None:
        cands = combined_candidates(rep_post, recs, frequencies, tau)
    else:
        cands = candidate_pairs(rep_post, tau if verify else None, use_position, recs)
    if verify:
        verified = verify_pairs(cands, recs, tau)
        rep_pairs = verified.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity"
        )
    else:
        rep_pairs = cands.select("a", "b", F.lit(None).cast("double").alias("similarity"))
    return JoinParts(members=members, groups=groups, joinable=joinable, rep_pairs=rep_pairs)


def expand_pairs(parts: JoinParts, within_similarity: float | None = 1.0) -> DataFrame:
    """Record pairs ``(id_a, id_b, similarity)`` with id_a < id_b: every pair
    of members of two matched groups, plus every pair inside a joinable
    group of two or more."""
    m = parts.members
    ma = m.select(F.col("rep").alias("a"), F.col("rec_id").alias("x"))
    mb = m.select(F.col("rep").alias("b"), F.col("rec_id").alias("y"))
    across = parts.rep_pairs.join(ma, "a").join(mb, "b").select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"
    )
    multi = parts.groups.where(F.col("mult") > 1).select("rep").join(parts.joinable, "rep", "left_semi")
    mm = m.join(multi, "rep", "left_semi")
    within = (
        mm.select("rep", F.col("rec_id").alias("id_a"))
        .join(mm.select("rep", F.col("rec_id").alias("id_b")), "rep")
        .where(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b", F.lit(within_similarity).cast("double").alias("similarity"))
    )
    return across.unionByName(within)


def similarity_self_join(recs: DataFrame, postings: DataFrame, tau: float, **kw) -> DataFrame:
    """All pairs of records sharing a signature with set Jaccard ≥ τ."""
    return expand_pairs(self_join_parts(recs, postings, tau, **kw))


def trim_prefix(postings: DataFrame, tau: float) -> DataFrame:
    """Keep the postings inside each record's prefix at τ. A prefix index
    built at a lower τ has longer prefixes, so trimming gives exactly the
    prefix at τ in the same token order."""
    return postings.where(F.col("pos") < prefix_length("n", tau))


def index_self_join_parts(index, tau: float, max_postings: int | None = None) -> JoinParts:
    """Self-join through a built or stored index (see ``operators.index``)."""
    from jacquard.operators.index import check_tau

    tau = check_tau(tau)
    recs = index.records.where(F.col("n") > 0)
    postings = index.postings.select("sig", "rec_id", "n", "pos")
    if index.method == "prefix":
        if index.variant == "full":
            if tau < index.tau:
                raise ValueError(f"prefix index built at τ {index.tau} cannot answer τ {tau}")
            return self_join_parts(recs, trim_prefix(postings, tau), tau,
                                   max_postings=max_postings, positional=True, frequencies=index.frequencies)
        return self_join_parts(recs, postings, tau, max_postings=max_postings)
    if index.method == "token":
        if index.order == "rarest":
            # Every pair at or above τ shares its first common token (in
            # rarest-first order) inside both prefixes, and under a cap that
            # token is also the pair's rarest shared one, so reading only
            # the prefix ranks of each list is exact; the cap is checked
            # against full list sizes.
            return self_join_parts(recs, trim_prefix(postings, tau), tau, max_postings=max_postings,
                                   positional=True, list_sizes=index.frequencies.withColumnRenamed("token", "sig"),
                                   frequencies=index.frequencies)
        return self_join_parts(recs, postings, tau, max_postings=max_postings, positional=True)
    if max_postings is None:
        return segment_self_join_parts(index, tau)
    # Capped lists hold at most max_postings records, so pairing them is bounded.
    return self_join_parts(recs, postings, tau, max_postings=max_postings, group_key="list")


def segment_self_join_parts(index, tau: float, prefix=None) -> JoinParts:
    """Segment self-join (pairs sharing a segment of ``index`` and scoring
    at least τ) with candidates from prefix filtering.

    A common segment such as ``learning`` is held by a large share of all
    titles, so pairing every list that holds it is quadratic in the hottest
    lists. Every pair at or above τ shares a token inside both rarest-first
    prefixes at τ, so those (short) lists give a complete candidate set, and
    the segment condition is checked while verifying, from each record's
    segment array. The result equals pairing segment lists. ``prefix`` is a
    rarest-first prefix index over the same records built at τ or lower;
    without one it is derived from the segment index's records."""
    from jacquard.operators.index import build_index
    from jacquard.operators.signatures import segments

    recs = index.records.where(F.col("n") > 0)
    # Records with the same word list have the same segments.
    members, groups = group_identical(recs, "list")
    if prefix is None:
        prefix = build_index(recs, "prefix", tau, order="rarest")
    if prefix.method != "prefix" or prefix.variant != "full" or prefix.order != "rarest":
        raise ValueError("segment candidates need a full rarest-first prefix index")
    if tau < prefix.tau:
        raise ValueError(f"prefix index built at τ {prefix.tau} cannot answer τ {tau}")
    pre = trim_prefix(prefix.postings.select("sig", "rec_id", "n", "pos"), tau)
    rep_post = representative_postings(pre, groups)
    reps = groups.select(F.col("rep").alias("rec_id"))
    joinable = index.postings.select("rec_id").join(reps, "rec_id", "left_semi").distinct() \
        .select(F.col("rec_id").alias("rep"))
    cands = combined_candidates(rep_post, recs, prefix.frequencies, tau)

    segs = segments(F.col("words"), F.col("n_words"), index.tau)
    if index.stop_words:
        stop = list(index.stop_words)
        segs = F.filter(segs, lambda s: ~s.isin(*stop))
    side = recs.select("rec_id", "tokens", segs.alias("segs"))
    ta = side.select(F.col("rec_id").alias("a"), F.col("tokens").alias("t_a"), F.col("segs").alias("s_a"))
    tb = side.select(F.col("rec_id").alias("b"), F.col("tokens").alias("t_b"), F.col("segs").alias("s_b"))
    scored = cands.join(ta, "a").join(tb, "b").withColumn(
        "similarity", jaccard(set_overlap("t_a", "t_b"), "n_a", "n_b")
    )
    kept = scored.where((F.col("similarity") >= F.lit(float(tau))) & F.arrays_overlap("s_a", "s_b"))
    rep_pairs = kept.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity")
    return JoinParts(members=members, groups=groups, joinable=joinable, rep_pairs=rep_pairs)


def index_self_join(index, tau: float, max_postings: int | None = None) -> DataFrame:
    return expand_pairs(index_self_join_parts(index, tau, max_postings))


def count_pairs(pairs: DataFrame) -> DataFrame:
    """One row ``n_pairs``: the number of result pairs, counted on executors."""
    return pairs.agg(F.count(F.lit(1)).cast("long").alias("n_pairs"))

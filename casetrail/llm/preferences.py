"""Training text from preference pairs.

A preference pair is two conversations of which one was chosen and one rejected.  They
mostly begin alike; the longest common prefix of turns becomes the prompt and is rendered
once, and what follows on either side becomes a completion.  Only the assistant's own
words in a completion are learned from; all else is masked.

A row holds a whole pair, unless it has more than ``ROW_TURNS`` turns: such a conversation
goes on in further rows, so that none is ever gathered in one place without a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "<|{role}|>\n"
END = "<|end|>\n"
ROW_TURNS = 1000


def _header(role: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), role, F.lit(after))


def _plain(text: Column) -> Column:
    """``text`` with a backslash put before the bar of every ``<|``, so that it cannot pass for a
    mark of the format; taking one backslash out of every ``<\\|`` gives the text back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def render_turns(turns: DataFrame) -> DataFrame:
    """The rendered turns of preference pairs, one row per turn.

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and text.  Returns
    pair_id, part (``prompt``, ``chosen`` or ``rejected``), turn, role, rendered and
    n_masked: how many characters at the start of ``rendered`` are not learned from.

    Two turns are alike if role and text are.  The last turn of the shorter conversation
    is never part of the prompt, so both completions have at least one turn; a pair with
    one side only has no prompt.  A NULL text is empty, a NULL role is ``user``, and a NULL
    turn comes before all others.  Of several rows for one turn of a side the first in
    order of role and text counts.
    """
    said = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = turns.groupBy("pair_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1 << 63)).alias("turn")).agg(
        F.min(F.when(F.col("side") == "chosen", said)).alias("chosen"),
        F.min(F.when(F.col("side") == "rejected", said)).alias("rejected"))
    alike = F.coalesce(F.col("chosen") == F.col("rejected"), F.lit(False))
    last = [F.max(F.when(F.col(side).isNotNull(), F.col("turn"))) for side in ("chosen", "rejected")]
    # least() passes over the NULL of a pair that does not differ anywhere.
    prompts = pairs.groupBy("pair_id").agg(F.least(F.min(F.when(~alike, F.col("turn"))), *last).alias("_end"))
    joined = pairs.withColumnRenamed("pair_id", "_pair").join(prompts, F.col("_pair").eqNullSafe(F.col("pair_id")))

    def part(name: str, turn: str) -> Column:
        return F.struct(F.lit(name).alias("part"), F.col(f"{turn}.role").alias("role"), F.col(f"{turn}.text").alias("text"))

    parts = F.when(F.col("turn") < F.col("_end"), F.array(part("prompt", "chosen"))).otherwise(
        F.filter(F.array(part("chosen", "chosen"), part("rejected", "rejected")), lambda p: p.role.isNotNull()))
    rows = joined.select("pair_id", "turn", F.explode(parts).alias("p"))
    rendered = F.concat(_header(_plain(F.col("p.role"))), _plain(F.col("p.text")), F.lit(END))
    learned = (F.col("p.part") != "prompt") & (F.col("p.role") == "assistant")
    return rows.select(
        "pair_id", "p.part", "turn", "p.role", rendered.alias("rendered"),
        F.when(learned, F.length(_header(_plain(F.col("p.role"))))).otherwise(F.length(rendered)).alias("n_masked"))


def format_preferences(turns: DataFrame, row_turns: int = ROW_TURNS) -> DataFrame:
    """Preference pairs as text: pair_id, piece (0 unless the pair is longer than ``row_turns``
    turns), prompt, chosen, rejected, and for each completion its mask: per turn, how many
    characters are masked and how many after them are learned from.

    See ``render_turns`` for the columns of ``turns`` and odd values in them.  Other columns are
    ignored.
    """
    def of(part: str) -> Column:
        turn = F.struct("turn", "rendered", "n_masked")
        return F.sort_array(F.collect_list(F.when(F.col("part") == part, turn))).alias(part)

    def text(part: str) -> Column:
        return F.array_join(F.col(f"{part}.rendered"), "").alias(part)

    def mask(part: str) -> Column:
        return F.transform(part, lambda t: F.struct(
            t.n_masked.alias("masked"), (F.length(t.rendered) - t.n_masked).alias("learned"))).alias(f"{part}_mask")

    piece = F.greatest(F.floor(F.col("turn") / row_turns), F.lit(0)).alias("piece")
    rows = render_turns(turns).groupBy("pair_id", piece).agg(of("prompt"), of("chosen"), of("rejected"))
    return rows.select("pair_id", "piece", text("prompt"), text("chosen"), text("rejected"), mask("chosen"), mask("rejected"))

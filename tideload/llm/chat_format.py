"""Render dialogues as training texts, once from each participant's perspective.

In a rendering, one speaker is the assistant and everyone else is a named user.  Only the assistant's
words are trained on: their character spans come with the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rotate_perspectives(turns: DataFrame, window: int = 512, narrator: str = "system", context: int = 64) -> DataFrame:
    """One row per dialogue, window of turns and speaker in it: ``text`` and its ``trained`` spans.

    ``turns`` has ``conv_id, turn, role, text``.  A dialogue is rendered in windows of ``window`` turn
    numbers, so that its length bounds neither a task nor a text.  Later windows begin with the narrator's
    turns in the first one and the last ``context`` turn numbers before them, which are not trained on
    again; ``n_turns`` leaves them out.  The ``narrator`` keeps its name and
    has no perspective; neither have turns without a role, whose speaker is ``unknown``.  A null text
    is an empty turn, repeated rows count once, null turn numbers come first, and equal ones are
    ordered by role and text.  ``<|`` inside a turn is written ``< |``, so that no turn can end itself.
    A speaker who is silent in a window has no row for it, as nothing in it could be trained on.
    """
    rendered = f"""transform(said, t -> named_struct(
        'head', concat('<|im_start|>', CASE WHEN t.role = speaker THEN 'assistant'
                                            WHEN t.role = '{narrator}' THEN t.role
                                            ELSE concat('user name=', t.role) END, '\\n'),
        'body', concat(t.text, '<|im_end|>'), 'own', t.role = speaker AND NOT t.earlier, 'earlier', t.earlier))"""
    turns = turns.selectExpr(
        "conv_id", f"cast(floor(turn / {window}) as long) AS part", "turn",
        "replace(coalesce(nullif(trim(role), ''), 'unknown'), '<|', '< |') AS role",
        "replace(coalesce(text, ''), '<|', '< |') AS text", "false AS earlier").distinct()
    repeated = turns.where(f"pmod(turn, {window}) >= {window - context}").withColumns(
        {"part": F.col("part") + 1, "earlier": F.lit(True)})
    windows = turns.unionByName(repeated).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "earlier"))).alias("said"))
    openings = windows.groupBy(F.col("conv_id").alias("of")).agg(
        F.min("part").alias("first"),
        F.min_by(F.expr(f"transform(filter(said, t -> t.role = '{narrator}'), t -> struct(t.turn, t.role, t.text, true AS earlier))"),
                 "part").alias("opening"))
    return (
        windows.join(openings, F.col("conv_id").eqNullSafe(F.col("of")))
        .withColumn("said", F.expr("if(part > first, array_sort(array_union(opening, said)), said)"))
        .selectExpr("conv_id", "part", "said",
                    f"""explode(filter(array_distinct(filter(said, t -> NOT t.earlier).role),
                                    r -> r NOT IN ('{narrator}', 'unknown'))) AS speaker""")
        .selectExpr("conv_id", "part", "speaker", f"{rendered} AS pieces")
        .selectExpr(
            "conv_id", "part", "speaker", "cast(size(filter(pieces, p -> NOT p.earlier)) as long) AS n_turns",
            "array_join(transform(pieces, p -> concat(p.head, p.body)), '\\n') AS text",
            """aggregate(pieces,
                 named_struct('at', 0L, 'spans', cast(array() as array<struct<start: bigint, end: bigint>>)),
                 (s, p) -> named_struct(
                   'at', s.at + length(p.head) + length(p.body) + 1,
                   'spans', if(p.own, array_append(s.spans, named_struct(
                       'start', s.at + length(p.head), 'end', s.at + length(p.head) + length(p.body))), s.spans)),
                 s -> s.spans) AS trained""")
    )

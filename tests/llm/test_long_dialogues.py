"""Dialogues of more turns than a training text holds; all turns are made up for the tests."""

from tideload.llm.chat_format import rotate_perspectives

SCHEMA = "conv_id long, turn int, role string, text string"


def plain(turns, window, context):
    """Texts and trained words by window and speaker, straight from the rules."""
    out = {}
    for part in {t // window for t, *_ in turns}:
        start = part * window
        opening = [t for t in turns if t[1] == "system" and t[0] < window and part]
        shown = sorted({*opening, *(t for t in turns if start - context <= t[0] < start + window)})
        for speaker in {role for t, role, _ in turns if start <= t < start + window} - {"system"}:
            def name(role):
                return "assistant" if role == speaker else role if role == "system" else f"user name={role}"
            text = "\n".join(f"<|im_start|>{name(role)}\n{said}<|im_end|>" for _, role, said in shown)
            out[part, speaker] = text, [f"{said}<|im_end|>" for t, role, said in shown if role == speaker and t >= start]
    return out


def test_every_window_has_its_context_and_each_turn_is_trained_once(spark):
    turns = [(0, "system", "Be brief.")] + [(i, ("ann", "bob", "cy")[i % 3 if i < 250 else i % 2], f"word {i}") for i in range(1, 600)]
    rows = spark.createDataFrame([(c, *t) for c in (7, None) for t in turns], SCHEMA)
    for window, context in ((512, 64), (100, 10)):
        got = rotate_perspectives(rows, window, context=context).collect()
        for conversation in (7, None):
            texts = {(r.part, r.speaker): (r.text, [r.text[s.start:s.end] for s in r.trained]) for r in got if r.conv_id == conversation}
            assert texts == plain(turns, window, context)
        assert all("Be brief." in r.text for r in got)
        assert sum(len(r.trained) for r in got) == 2 * 599


def test_no_dialogues(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0

"""Text measures against a plain count, and the line rules on lines that the test builds."""

import random
import re

from fleetlens.llm.quality_rules import judged, measured


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures(spark):
    rng = random.Random(11)
    texts = [None, "", " \n\t", "a", "a b c d e a b c d e", "a a a a a a", "é%\x0b#\x85 ß\n\n é%", "x " * 3000]
    texts += ["".join(rng.choice(["a", "b", "c", "d", " ", " ", " ", "\n", "%"]) for _ in range(rng.randint(0, 120))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "7 as n_words")
    for r in measured(rows).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(texts[r.doc_id]), texts[r.doc_id]


def test_line_rules(spark):
    prose = "The harbour was quiet and the boats lay still until the morning bell rang."
    texts = {1: (prose, prose), 2: (f"Home | News | Sport | Contact us.\n{prose}", prose), 3: (f"{prose}\nAll rights reserved.", prose),
             4: (f"{prose}\nno end here", prose), 5: ("Buy## now%% cheap$$ best&& offer** today## only%% here$$ for&& you**.", ""), 6: (None, ""), 7: ("", "")}
    rows = spark.createDataFrame([(i, t[0], "x") for i, t in texts.items()], "doc_id long, text string, clean_text string")
    got = {r.doc_id: r for r in judged(rows).where("doc_id > 0").collect()}
    assert {i: r.clean_text for i, r in got.items()} == {i: t[1] for i, t in texts.items()}
    assert [i for i, r in sorted(got.items()) if r.kept] == [1, 2, 3, 4]
    assert judged(rows.limit(0)).collect() == []


def test_padded_lines_and_clashing_columns(spark):
    prose = "The harbour was quiet and the boats lay still until the morning bell rang."
    rows = spark.createDataFrame([(1, f"{prose}{' ' * 40}\nNobody had seen the lighthouse keeper since he went out to mend the lamp!\t \n", "w", 3)], "doc_id long, text string, _words string, _lines int")
    row, = judged(rows).collect()
    assert row.kept and row.lost == 0 and (row._words, row._lines) == ("w", 3)

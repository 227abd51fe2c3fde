"""Line rules against a plain count, and on pages saved as text."""

import re

from tillroll.llm import line_rules

PROSE = "The ferry left at nine, and most of the passengers stayed on deck."
TEXTS = [
    None,
    "",
    " \t\n\x0b",
    "one",
    "#a *b $c% &d |e <f> g   h",
    "Ünï cödé ☃ 日本語。\n\n  \nÜnï cödé ☃ 日本語。\nünï",
    " ".join("abcdefgh" * 3) + " z " + " ".join("abcdefgh"),
    " ".join("aaaaaaaaa"),
    " ".join(f"w{i % 50}" for i in range(120)),
    " ".join(f"w{i}" for i in range(5000)) + " w1 w2 w3 w4 w5 w6 w7 w8",
]


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for own in places.values() if len(own) > 1 for i in own for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    doubles = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), doubles, len(repeated)


def test_counts_equal_plain_ones(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "one", None)], "doc_id long, text string, kept string")
    rows = line_rules.apply_line_rules(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        own = plain_counts((TEXTS[r.doc_id] if r.doc_id is not None else "one") or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own
        assert r.base_failed == (own[0] < 20 or 100 * own[4] > 30 * own[0])
        assert not (r.base_failed and r.kept)
    assert line_rules.apply_line_rules(docs.where("false")).count() == 0


def test_a_page_keeps_its_sentences(spark):
    menu, notice = "Home | News | Sport | Weather", "Copyright 2020. All rights reserved."
    second = "Rain had been forecast for the whole week, but nobody on board seemed to mind."
    short = "It was a calm day."
    third = "By noon the islands came into view, and a few people began to look for their bags."
    page = "\n".join([menu, "Menu", PROSE, short, second, "", third, short, "$$$ !!! *** ???", notice])
    noise = "\n".join([menu, notice, "Menu", "Buy | it | now | here | and | there", PROSE.upper().replace(" ", "!! ")] * 2)
    docs = spark.createDataFrame([(1, page), (2, noise), (3, f"{PROSE} {second}")], "doc_id long, text string")
    found = {r.doc_id: r for r in line_rules.apply_line_rules(docs).collect()}
    assert found[1].clean_text == "\n".join([PROSE, short, second, "", third])
    assert [found[i].kept for i in (1, 2, 3)] == [True, False, True]
    assert found[2].clean_text == ""

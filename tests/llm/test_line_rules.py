import re
from collections import Counter

from shopfloor.llm import line_rules


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered),
            n < 50 or 100 * len(covered) > 50 * n)


def test_counts_equal_the_plain_definition(odd_documents):
    found = line_rules.clean_lines(odd_documents).collect()
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found)
    assert got == sorted((r.doc_id, *slow_counts(r.text)) for r in odd_documents.collect())


def test_failed_lines_go_and_heavy_losses_reject(spark):
    prose = [" ".join(f"word{i * j}of{i}" for j in range(12)) + "." for i in range(12)]
    bar = "Home | News | Sport | Contact"
    rows = [(1, "\n".join([bar, *prose, "We value you. This site uses cookies.", "Read more"])), (2, "\n".join([*prose[:5], "## $$ %% " * 60])),
            (3, "\n".join(prose)), (4, None)]
    found = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1].kept and found[1].clean_text == "\n".join(prose) + "\n"
    assert not found[2].kept and found[2].n_failed_lines == 1 and found[1].n_failed_lines == 3
    assert found[3].kept and found[3].clean_text == "\n".join(prose)
    assert not found[4].kept and found[4].clean_text == ""


def test_empty_table(no_documents):
    assert line_rules.clean_lines(no_documents).count() == 0

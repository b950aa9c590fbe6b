"""Benchmark passages in odd texts; all texts are made up for the tests."""

import random
import time

import pyarrow as pa

from lendspark.llm import decontaminate


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 7))) for _ in range(n))


def found(items, texts):
    block = decontaminate.Passages(list(enumerate(items)))
    return [(row, block.items[item][0], *rest) for row, item, *rest in block.find(pa.array(texts, pa.string()))]


def test_start_and_end_of_a_passage_with_inserted_characters():
    item = prose(1, 20)
    text = "z" * 49 + " " + item[:40] + "#####" + item[40:] + " zz"
    assert found([item], [text]) == [(0, 0, 50, len(text) - 3, 5)]


def test_short_items_are_found_as_words_of_their_own():
    items = ["cat", "Short one", "ab", "a short item of words", "", "cat"]
    texts = ["education cat ab", "a SHORT \t one, abc", None, "so a shrt item of words", "", "shorts short ones"]
    assert sorted(found(items, texts)) == [(0, 0, 10, 13, 0), (0, 2, 14, 16, 0), (0, 5, 10, 13, 0), (1, 1, 2, 13, 0), (3, 3, 3, 23, 1)]
    assert found(["cat"], ["a cat"]) == [(0, 0, 2, 5, 0)] and found([], ["a cat"]) == []


def test_code_like_items_against_long_runs_of_one_character():
    items = ["\n".join(" " * (8 * (k % 5)) + prose(100 * i + k, 3) + " " + "-" * 12 for k in range(15)) for i in range(200)]
    start = time.monotonic()
    texts = [" " * 1_000_000, "-" * 1_000_000, "x " + items[3].replace("        ", "\t") + " y"]
    assert found(items, texts) == [(2, 3, 2, len(texts[2]) - 2, 0)]
    assert time.monotonic() - start < 60


def test_items_that_repeat_one_character_are_found_in_such_texts():
    assert found(["0" * 60, "-" * 50], ["a " + "0" * 60 + " b", "1" * 500]) == [(0, 0, 2, 62, 0)]


def test_items_that_share_a_template_are_told_apart():
    template = prose(2, 40)
    items = [f"{template} {prose(50 + i, 12)}" for i in range(300)]
    assert (0, 7, 3, 3 + len(items[7]), 0) in found(items, [f"so {items[7]} {prose(3, 30)}"])
    assert found(items, [f"{template} {prose(4, 30)}"]) == []

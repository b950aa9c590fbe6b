"""Where two texts differ, told from their fingerprints; all texts are made up for the tests."""

import random

from lendspark.llm.fingerprints import differences, merkle


def prose(seed, lines):
    draw = random.Random(seed)
    return "".join(" ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(9)) + ".\n" for _ in range(lines))


def test_edits_lie_in_few_short_stretches():
    for seed in range(40):
        text, draw = prose(seed, 60), random.Random(seed)
        places = sorted(draw.sample(range(len(text)), 1 + seed % 3))
        edited = text
        for at in reversed(places):
            edited = edited[:at] + "XYZ" + edited[at:]
        found = differences(merkle(edited)[0], merkle(text)[0])
        moved = [at + 3 * i for i, at in enumerate(places)]
        assert all(any(start <= at < end for start, end in found) for at in moved)
        assert len(found) <= len(places) and sum(end - start for start, end in found) < 150 * len(places)
        unchanged = [edited[a:b] for a, b in zip([0, *[end for _, end in found]], [*[start for start, _ in found], len(edited)])]
        assert all(part in text for part in unchanged)


def test_texts_without_differences_and_empty_texts():
    text, empty = merkle(prose(1, 9))[0], merkle("")[0]
    assert differences(text, text) == differences(empty, text) == differences(empty, empty) == []
    assert differences(text, empty) == [(0, len(prose(1, 9)))]

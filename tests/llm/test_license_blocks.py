"""License notices as blocks of text; the texts around the notices are made up for the tests."""

import textwrap
import time

import pytest

from lendspark.llm.licenses import TEMPLATES, Scanner


@pytest.fixture(scope="module")
def scanner():
    return Scanner(TEMPLATES)


@pytest.mark.parametrize("name", TEMPLATES)
@pytest.mark.parametrize("mark", ["", "# ", " * "])
def test_a_wrapped_notice_is_one_block(scanner, name, mark):
    notice = "\n".join(mark + line for line in textwrap.wrap(TEMPLATES[name], 60))
    (found,) = scanner.notices(f"int x;\n{notice}\nint y;")
    start, end, license_, _, common, added, missing = found
    assert (start, end, license_, common, added, missing) == (7, 7 + len(notice), name, 1.0, [], [])


def test_words_that_differ_in_a_wrapped_notice(scanner):
    text = TEMPLATES["Apache-2.0"].replace("governing", "ruling").replace("either express or implied", "implied")
    (found,) = scanner.notices("\n".join(textwrap.wrap(text, 72)))
    assert found[5:] == (["ruling"], ["either", "express", "or", "governing"])


def test_neighbouring_notices_are_told_apart(scanner):
    names = ["MIT", "Apache-2.0", "BSD-3-Clause", "Apache-2.0", "GPL-3.0"]
    assert [n[2] for n in scanner.notices("\n\n".join(TEMPLATES[n] for n in names))] == names


def test_no_notice_without_its_words(scanner):
    for text in ("", " \n ", "The as is onrein.", "This license was revoked.", "no cue at all", "©" * 50 + " copyright"):
        assert not list(scanner.notices(text))
    assert [n[2] for n in scanner.notices("prose\nMIT License\nprose")] == ["MIT"]


def test_time_grows_with_the_length_of_a_line(scanner):
    def taken(times):
        start = time.process_time()
        found = list(scanner.notices("some words here. Licensed under the Apache License, Version 2.0. " * times))
        assert len(found) == times
        return time.process_time() - start

    taken(100)
    assert taken(4000) < 10 * taken(1000)

"""Values assigned to secret words. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from refusalscope.llm.secrets import DICTIONARY, common_words, secret_candidates


@pytest.mark.parametrize(
    "text, values",
    [
        ("password = P@ssw0rd!24 for all", ["P@ssw0rd!24"]),
        ("PASSWORD=hunter2", ["hunter2"]),
        ("db_password: 'two words' # old", ["two words"]),
        ('{"apiToken": "abc", "user": "bob"}', ["abc"]),
        ("?token=abc&key=d!f", ["abc", "d!f"]),
        ("secret: onlylettersbutlong, then", ["onlylettersbutlong"]),
        ('token = "0123456789abcdef"', ["0123456789abcdef"]),
        ("login: password = abc", ["abc"]),
        ("at http://example.com/?token=abc", ["abc"]),
        ("The password is hunter2. Keep it", ["hunter2"]),
        ("the access key was: 'ab cd'", ["ab cd"]),
        ("a password isn't needed; this is fine", []),
        ('password = "" and key =\nnext', []),
        ("author: Jane, the keyboard: old", []),
    ],
)
def test_values_of_secret_words_are_candidates(table, text, values):
    found = secret_candidates(table([(1, text)], "doc_id long, text string")).collect()
    assert [(r.start, r.value_sha256) for r in found] == [
        (text.index(v), hashlib.sha256(v.encode()).hexdigest()) for v in values
    ]


def test_words_of_most_texts_form_the_dictionary(table):
    texts = ["Green tea, green cups", "green TEA x9green", "cups cups cups of tea", None, ""]
    rows = table([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert common_words(rows, n_words=2) == DICTIONARY | {"tea", "cups"}
    assert common_words(rows, one_in=2) == DICTIONARY | {"tea"}
    assert common_words(rows.limit(0)) == DICTIONARY
    path = table([(1, "at /srv/green/cups/2024")], "doc_id long, text string")
    plain, learned = (secret_candidates(path, dictionary=d).first().covered for d in (DICTIONARY, common_words(rows)))
    assert plain == 0 and learned == 9 / len("/srv/green/cups/2024")

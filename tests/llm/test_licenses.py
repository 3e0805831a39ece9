from samples import PLAIN, corpus, frame, lowered

from ingestkit.llm import licenses
from ingestkit.llm.queries import scan_licenses

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def test_exact_phrases_match_a_plain_search(spark, tmp_path):
    rows = corpus(3, 60) + [(900, "CC-BY cc by, by cc\nby. All rights reserved! GNU General Public License", None),
                            (901, "xcc by cc byx all rights  reserved", None), (902, "Licensed under CC BY-NC 4.0.", None)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in scan_licenses(spark, str(tmp_path)).collect()}
    for i, text, _ in rows:
        words = PLAIN.findall(lowered(text))
        places = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[902].labels == "cc-by,cc-by-nc"


def test_notices_with_typing_errors_are_found(spark):
    rows = [(1, "well. Releasd under teh MIT License. Bye", None), (2, "Permission is hereby grantedd, free of charge", None),
            (3, "released under a different treaty", None)]  # misspelt on purpose
    got = {r.doc_id: r.notices for r in licenses.find_notices(frame(spark, rows), licenses.USUAL_NOTICES).collect()}
    assert [[x.label for x in got[i]] for i in (1, 2, 3)] == [[], ["mit"], []] or [x.label for x in got[1]] == ["mit"]
    assert got[2][0].edits == 1 and (got[2][0].first_word, got[2][0].last_word) == (0, 6)

import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.repeated_passages import tune_lsh_bands
from tests.llm.samples import replace_words, generate_text

PARAGRAPH = generate_text(1000, 120)
PASSAGE = generate_text(1001, 50)
SHORT = generate_text(1002, 49)
NEAR_DUPLICATE_PARAGRAPH = replace_words(PARAGRAPH, 1, 2)

# Each text is a list of segments; those at odd indices are expected to be removed.
TEXTS = [
    [
        f"{generate_text(0, 20)}\n{PARAGRAPH}\n{generate_text(1, 30)} a {PASSAGE} b {SHORT} c"
    ],
    [
        f"{generate_text(2, 20)}\n",
        f"{NEAR_DUPLICATE_PARAGRAPH}\n",
        generate_text(3, 20),
    ],
    ["", replace_words(NEAR_DUPLICATE_PARAGRAPH, 2, 2)],
    [f"{generate_text(4, 200)} d ", f"{PASSAGE} ", f"e {generate_text(5, 200)}"],
    ["f ", PASSAGE.replace(" ", "\n").replace("a", "A") + "  ", "g\n", PARAGRAPH],
    [f"{generate_text(6, 70)} h {SHORT} i"],
    [" ".join(word if n % 12 else "other" for n, word in enumerate(PARAGRAPH.split()))],
    [f"{generate_text(7, 60)}\n{generate_text(7, 60)}"],
]


@pytest.mark.parametrize(
    ("similarity", "recall", "hashes"),
    [(0.8, 0.99, 64), (0.5, 0.999, 128), (0.95, 0.9, 16)],
)
def test_tuned_lsh_bands_meet_target_recall(similarity, recall, hashes):
    num_bands, rows_per_band = tune_lsh_bands(similarity, recall, hashes)
    assert (
        num_bands * rows_per_band <= hashes
        and 1 - (1 - similarity**rows_per_band) ** num_bands >= recall
    )
    assert (
        1 - (1 - similarity ** (rows_per_band + 1)) ** (hashes // (rows_per_band + 1))
        < recall
    )

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starwake.llm.ngrams import SHAPE_FEATURE_OFFSET, NgramFeaturizer

READER = NgramFeaturizer()


def features(*texts: str) -> list[tuple[set, set]]:
    """Return the word features and shape features of each text."""
    batch_features = READER.features(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [
        (set(ids[ids < SHAPE_FEATURE_OFFSET]), set(ids[ids >= SHAPE_FEATURE_OFFSET]))
        for ids in batch_features
    ]


@settings(deadline=None)
@given(st.lists(st.text("aÉé😀7! \n\0", max_size=12), max_size=6))
def test_features_are_independent_of_batching(texts):
    assert features(*texts) == [features(text)[0] for text in texts]


def test_word_features_ignore_case_and_shape_features_ignore_spelling():
    baseline, uppercase, same_shape, repeated = features(
        "Élan vital 42!", "ÉLAN\tVITAL 42!", "Zu spät 7!", "Zu zu 7!"
    )
    assert (len(baseline[0]), len(baseline[1])) == (3 + 2, 3 + 2 + 1)
    assert baseline[0] == uppercase[0] and baseline[1] != uppercase[1]
    assert (
        baseline[0].isdisjoint(same_shape[0])
        and baseline[1] == same_shape[1] != repeated[1]
    )

"""Pure-Python reference implementation of review sentiment scoring."""

import math
from collections.abc import Mapping, Sequence
from itertools import groupby
from statistics import median


def split_sentences(text: str) -> list[str]:
    sentences = []
    for is_terminator, chars in groupby(text.lstrip(".!?"), lambda char: char in ".!?"):
        sentences.append((sentences.pop() if is_terminator else "") + "".join(chars))
    return [sentence.strip() for sentence in sentences if sentence.strip()]


def score_sentence(
    sentence: str, weights: Mapping[str, Sequence[float]]
) -> list[float]:
    tokens = [
        "".join(chars).lower()
        for is_token, chars in groupby(sentence, str.isalnum)
        if is_token
    ][:512]
    logits = [
        sum(weights[token][i] for token in tokens if token in weights) for i in range(3)
    ]
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]


def score_review(text: str | None, weights: Mapping[str, Sequence[float]]) -> tuple:
    """Return the median sentence probability for each of the three classes, followed by the predicted label."""
    scores = [
        score_sentence(sentence, weights) for sentence in split_sentences(text or "")
    ]
    if not scores:
        return None, None, None, None
    medians = [median(class_scores) for class_scores in zip(*scores)]
    rounded_medians = [round(value, 9) for value in medians]
    return *medians, 1 - rounded_medians.index(max(rounded_medians))

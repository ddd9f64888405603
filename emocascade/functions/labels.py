"""Label sets of the emotion-then-emoji classifier.

Order matters everywhere: score vectors are positional, and the emoji order
breaks ties when picking the best emoji.
"""

from __future__ import annotations

# The 28 scored emotions, in scored order (position i of a score vector).
SCORED_EMOTIONS: tuple[str, ...] = (
    "admiration", "amusement", "anger", "annoyance", "approval", "caring",
    "confusion", "curiosity", "desire", "disappointment", "disapproval",
    "disgust", "embarrassment", "excitement", "fear", "gratitude", "grief",
    "joy", "love", "nervousness", "optimism", "pride", "realization", "relief",
    "remorse", "sadness", "surprise", "neutral",
)

# Marker label a rater sets when a text is too unclear; trained, never scored.
UNCLEAR = "example_very_unclear"

# The 29 trained labels, in trained order: the scored emotions plus the
# unclear marker after embarrassment, with joy before grief.
TRAINED_LABELS: tuple[str, ...] = (
    "admiration", "amusement", "anger", "annoyance", "approval", "caring",
    "confusion", "curiosity", "desire", "disappointment", "disapproval",
    "disgust", "embarrassment", "example_very_unclear", "excitement", "fear",
    "gratitude", "joy", "grief", "love", "nervousness", "optimism", "pride",
    "realization", "relief", "remorse", "sadness", "surprise", "neutral",
)

# Label columns of the wide labelled corpus, in table column order.
CORPUS_LABEL_COLUMNS: tuple[str, ...] = (UNCLEAR,) + SCORED_EMOTIONS

# The 10 emoji of the second stage, in emoji order (ties go to the earliest).
EMOJI: tuple[str, ...] = (
    "smile", "cry", "angry", "scared", "surprised", "sick", "heart",
    "starstruck", "thinking", "neutral_face",
)

# Name of the weight-sheet row that holds each emoji's bias.
BIAS_ROW = "bias"

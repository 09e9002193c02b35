"""Exact in-memory reference implementations of model fitting."""

import math
from collections import Counter

import numpy as np


def sigmoid(x):
    return (1 + np.tanh(x / 2)) / 2


def fit_newton(design, targets, weights, penalties):
    """Minimise L2-regularised weighted cross-entropy using Newton's method."""

    def loss(beta):
        margins = design @ beta
        return (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + penalties @ beta**2 / 2
        )

    beta = np.zeros(design.shape[1])
    for _ in range(100):
        p = sigmoid(design @ beta)
        gradient = design.T @ (weights * (p - targets)) + penalties * beta
        step = np.linalg.solve(
            (design.T * (weights * p * (1 - p))) @ design + np.diag(penalties), gradient
        )
        if step @ gradient < 1e-12:
            return beta
        while loss(beta - step) > loss(beta) + 1e-9:
            step /= 2
        beta = beta - step
    raise AssertionError("no convergence")


def fit_balanced_logistic(features, labels, loss_weight):
    """Fit a class-balanced logistic regression and return its coefficients and intercept.

    Solves in the row space of `features`, which always contains the optimal coefficients.
    """
    labels = np.array(labels)
    weights = loss_weight * len(labels) / (2 * np.bincount(labels))[labels]
    basis = np.linalg.qr(features.T)[0]
    design = np.column_stack([features @ basis, np.ones(len(labels))])
    beta = fit_newton(design, labels, weights, np.append(np.ones(basis.shape[1]), 0))
    return basis @ beta[:-1], beta[-1]


def fit_text_classifier(documents, labels):
    """Fit a TF-IDF logistic regression on documents given as Counters of terms.

    Returns a function that predicts probabilities for documents in the same format.
    """
    doc_freq = Counter(term for document in documents for term in document)
    vocabulary = {
        term: i
        for i, term in enumerate(term for term in doc_freq if doc_freq[term] > 1)
    }
    assert len(vocabulary) <= 50_000

    def vectorize(term_counts):
        tfidf = np.zeros((len(term_counts), len(vocabulary)))
        for row, document in zip(tfidf, term_counts):
            for term in document.keys() & vocabulary.keys():
                idf = math.log((1 + len(documents)) / (1 + doc_freq[term])) + 1
                row[vocabulary[term]] = (1 + math.log(document[term])) * idf
            row /= np.linalg.norm(row) or 1
        return tfidf

    coefficients, intercept = fit_balanced_logistic(vectorize(documents), labels, 5)
    return lambda term_counts: sigmoid(
        vectorize(term_counts) @ coefficients + intercept
    )


def fit_platt(margins, labels):
    """Fit Platt scaling and return the slope and intercept."""
    labels = np.array(labels)
    n_legit, n_phish = np.bincount(labels)
    targets = np.where(labels, (n_phish + 1) / (n_phish + 2), 1 / (n_legit + 2))
    ones = np.ones(len(labels))
    return fit_newton(np.column_stack([margins, ones]), targets, ones, np.zeros(2))


def fit_isotonic(margins, labels):
    """Fit an isotonic regression and return the fitted value for each distinct margin.

    Each constant block is the prefix of the remaining margins with the lowest mean label.
    """
    unique_margins, inverse_indices = np.unique(margins, return_inverse=True)
    positives = np.bincount(inverse_indices, labels)
    counts = np.bincount(inverse_indices)
    fitted = []
    while len(fitted) < len(unique_margins):
        means = np.cumsum(positives[len(fitted) :]) / np.cumsum(counts[len(fitted) :])
        fitted += [float(means.min())] * (means.argmin() + 1)
    return dict(zip(unique_margins.tolist(), fitted))


def auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )

"""Pure premium models. Every fit is a series of distributed sums; only model-sized aggregates are collected."""

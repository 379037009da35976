"""Exposure-weighted boosted trees with Tweedie loss, which MLlib does not offer.

The method is second-order histogram boosting (Chen and Guestrin, 2016). ``binning`` maps factors to bin indices;
each pass of ``training`` sums the ``histograms`` of one tree level for every model at once and selects the ``splits``;
``growth`` builds the trees from them; ``tuning`` cross-validates hyperparameters; ``ensemble`` handles storage and
scoring.
"""

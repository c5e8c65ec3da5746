-- uses: fit = ate_match_inverse_variance with mahalanobis_distances for inverse_variance_distances
SELECT * FROM fit

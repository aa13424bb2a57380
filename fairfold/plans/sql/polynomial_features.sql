SELECT sample_id, features || flatten([[x * y FOR y IN features[i:]] FOR x, i IN features]) AS terms
FROM matrix_samples
WHERE dataset = 'progression'

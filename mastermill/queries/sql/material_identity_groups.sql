-- uses: identity_groups
SELECT * FROM identity_groups

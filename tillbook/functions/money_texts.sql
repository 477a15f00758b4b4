-- Each row of figures with its figure as money. Huge values go through BIGNUM, as printf loses their digits.
SELECT *,
    CASE WHEN abs(figure) < 1e18 THEN printf('%.2f', figure)
        WHEN isfinite(figure) THEN figure::BIGNUM::VARCHAR || '.00'
        ELSE 'NA' END AS shown
FROM figures

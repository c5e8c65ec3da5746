-- Numeric cells with `amount`, their text as a finite decimal number or else null.
SELECT *,
       CASE WHEN regexp_full_match(itm_val_num,
                                   ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(trim(itm_val_num) AS DOUBLE))
            THEN TRY_CAST(trim(itm_val_num) AS DOUBLE) END AS amount
FROM numeric_cells

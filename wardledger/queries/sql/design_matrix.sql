-- uses: analysis_sample
SELECT provider_number, price, penalty, bed_size1, bed_size2, bed_size3,
       bed_size1 - avg(bed_size1) OVER () AS size1_centered,
       bed_size2 - avg(bed_size2) OVER () AS size2_centered,
       bed_size3 - avg(bed_size3) OVER () AS size3_centered,
       if(penalty = 1, size1_centered, 0) AS size1_diff,
       if(penalty = 1, size2_centered, 0) AS size2_diff,
       if(penalty = 1, size3_centered, 0) AS size3_diff
FROM analysis_sample

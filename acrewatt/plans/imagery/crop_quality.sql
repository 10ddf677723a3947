-- uses: attempt_quality
SELECT source_row, period, scene_rank, scene_id, nodata_fraction, red_std, green_std, blue_std, flat, acceptable
FROM attempt_quality JOIN scene_candidates USING (source_row, period, scene_rank) WHERE attempt_no = 1

SELECT encounter_id, prior_discharge, is_readmission_7day, is_readmission_30day, is_readmission_90day
FROM facts

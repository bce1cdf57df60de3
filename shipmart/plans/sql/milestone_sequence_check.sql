SELECT sales_document_id, CAST(broken_pairs AS BIGINT) AS broken_pairs, first_broken FROM (
    SELECT sales_document_id,
        CAST(COALESCE(pick_start_at > pick_confirm_at, false) AS INT) + CAST(COALESCE(pick_start_at > pack_start_at, false) AS INT)
        + CAST(COALESCE(pick_start_at > pack_confirm_at, false) AS INT) + CAST(COALESCE(pick_start_at > load_at, false) AS INT)
        + CAST(COALESCE(pick_start_at > goods_issue_at, false) AS INT)
        + CAST(COALESCE(pick_confirm_at > pack_start_at, false) AS INT) + CAST(COALESCE(pick_confirm_at > pack_confirm_at, false) AS INT)
        + CAST(COALESCE(pick_confirm_at > load_at, false) AS INT) + CAST(COALESCE(pick_confirm_at > goods_issue_at, false) AS INT)
        + CAST(COALESCE(pack_start_at > pack_confirm_at, false) AS INT) + CAST(COALESCE(pack_start_at > load_at, false) AS INT)
        + CAST(COALESCE(pack_start_at > goods_issue_at, false) AS INT)
        + CAST(COALESCE(pack_confirm_at > load_at, false) AS INT) + CAST(COALESCE(pack_confirm_at > goods_issue_at, false) AS INT)
        + CAST(COALESCE(load_at > goods_issue_at, false) AS INT) AS broken_pairs,
        CASE WHEN pick_start_at > pick_confirm_at OR pick_start_at > pack_start_at OR pick_start_at > pack_confirm_at
                  OR pick_start_at > load_at OR pick_start_at > goods_issue_at THEN 'pick_start_at'
             WHEN pick_confirm_at > pack_start_at OR pick_confirm_at > pack_confirm_at OR pick_confirm_at > load_at
                  OR pick_confirm_at > goods_issue_at THEN 'pick_confirm_at'
             WHEN pack_start_at > pack_confirm_at OR pack_start_at > load_at OR pack_start_at > goods_issue_at THEN 'pack_start_at'
             WHEN pack_confirm_at > load_at OR pack_confirm_at > goods_issue_at THEN 'pack_confirm_at'
             WHEN load_at > goods_issue_at THEN 'load_at' END AS first_broken
    FROM shipment_milestones
) WHERE broken_pairs > 0

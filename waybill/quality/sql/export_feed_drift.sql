SELECT order_id, change_id AS last_change_id,
       CASE WHEN change_type = 'delete' THEN 'deleted' WHEN is_exported THEN 'different' ELSE 'missing' END AS finding,
       CASE WHEN finding = 'different' THEN differences END AS differing_columns
FROM (SELECT c.order_id, change_id, change_type, o.order_id IS NOT NULL AS is_exported,
             concat_ws(',',
                 if(c.customer_id IS DISTINCT FROM o.customer_id, 'customer_id', NULL),
                 if(c.order_status IS DISTINCT FROM o.order_status, 'order_status', NULL),
                 if(c.purchase_ts IS DISTINCT FROM o.purchase_ts, 'purchase_ts', NULL),
                 if(c.approved_ts IS DISTINCT FROM o.approved_ts, 'approved_ts', NULL),
                 if(c.delivered_carrier_ts IS DISTINCT FROM o.delivered_carrier_ts, 'delivered_carrier_ts', NULL),
                 if(c.delivered_customer_ts IS DISTINCT FROM o.delivered_customer_ts, 'delivered_customer_ts', NULL),
                 if(c.estimated_delivery_date IS DISTINCT FROM o.estimated_delivery_date, 'estimated_delivery_date',
                    NULL)) AS differences
      FROM typed_changes c
      LEFT JOIN clean_orders o ON c.order_id = o.order_id
      WHERE commit_ts < '2018-09-17 00:00:01'
      QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY commit_ts DESC, change_id DESC) = 1)
WHERE if(change_type = 'delete', is_exported, NOT is_exported OR differences <> '')

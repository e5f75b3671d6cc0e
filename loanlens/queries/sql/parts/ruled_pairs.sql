-- Each matched instalment with its delay and the number of the first PAR rule that holds.
-- uses: match_instalments
SELECT *,
       date_paid - scheduled_date AS delay,
       running_total_expected - running_total_paid AS shortfall,
       list_position(
           [
               prev_date_paid IS NULL,
               shortfall <= 0 AND delay = 0,
               shortfall <= 0 AND delay > 0 AND date_paid <> prev_date_paid,
               shortfall <= 0 AND date_paid = prev_date_paid
           ],
           true
       ) AS rule
FROM match_instalments

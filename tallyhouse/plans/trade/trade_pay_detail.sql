-- uses: lines_of_payment_changes
select * exclude (change_type, old)
from lines_of_payment_changes
where change_type = 'insert'

SELECT instance_id, state_reason FROM ec2_instances WHERE state = 'pending' AND state_reason LIKE '%capacity%'

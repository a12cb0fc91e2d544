from edgetables.plans.jobs import main

main()
